"""Jobs over the launch tracker export: conforming, OTL measures, publishing."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.functions.months import as_date, period_before
from kpirecon.functions.text import normalize_sku as sku_expr
from kpirecon.operators.revisions import current_revisions
from kpirecon.plans import launches as L
from kpirecon.plans import publish as P
from kpirecon.plans.current_state import current_state, merge_latest
from kpirecon.plans.miss_drivers import miss_drivers, slice_counts
from kpirecon.plans.launch_counts import apply_batches, current_counts, open_counts
from kpirecon.session import reliable_checkpoint, work_path
from kpirecon.sources.sinks import completed, mark_completed, read_partitioned, replace_partition, write_partitions
from kpirecon.sources.tables import SCHEMAS, Extracts

DEFAULT_AS_OF = L.DEFAULT_AS_OF


def _launches(spark: SparkSession, base_dir: str) -> DataFrame:
    return Extracts(spark, base_dir)("launches")


def _calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return Extracts(spark, base_dir)("close_calendar")


def _rows(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    return L.metric_rows(L.live_launches(_launches(spark, base_dir)), as_of)


def _cube(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    """The launch cube, stored: brands and pools both count over it."""
    return reliable_checkpoint(L.launch_cube(_rows(spark, base_dir, as_of)))


def _publish_if_open(spark: SparkSession, base_dir: str, target: str, rows: DataFrame, as_of,
                     out_dir: str | None) -> DataFrame:
    """Replace the period's rows of ``target`` when the close-day gate is
    open; leave the table untouched when it is shut. The rows (aggregates,
    one per metric and month) are stored once in the checkpoint folder, so
    publishing and returning them does not compute them twice."""
    day = as_date(as_of)
    open_ = P.gate_is_open(_calendar(spark, base_dir), day)
    stored = reliable_checkpoint(rows)
    if open_:
        period = period_before(day)
        root = out_dir or work_path(spark, "otl", base_dir)
        replace_partition(stored.filter(F.col("fiscal_month") == period), os.path.join(root, target), "period", period)
    return stored


# ---------------------------------------------------------------- row-level jobs

def drop_cancelled_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch rows that are neither on hold nor cancelled (NULL flags drop)."""
    return L.drop_cancelled(_launches(spark, base_dir)).select("launch_id", "modified_at", "on_hold", "plan_cancelled")


def closed_period_launches(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, originals_only: bool = True) -> DataFrame:
    """Launch rows planned in closed months, optionally originals only."""
    rows = L.closed_periods(_launches(spark, base_dir), as_of, "dc_plan_date", originals_only)
    return rows.select("launch_id", "modified_at", "dc_plan_date", "original_record")


def split_pooled_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unpooled row and the original pooled rows, tagged."""
    return L.split_pooled(_launches(spark, base_dir)).select("launch_id", "modified_at", "pool", "pooled")


def normalize_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised SKU for every distinct raw material number."""
    numbers = _launches(spark, base_dir).select("material_number").distinct()
    return numbers.select("material_number", sku_expr(F.col("material_number")).alias("sku"))


def launch_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed current, live launch records."""
    return L.conform(L.live_launches(_launches(spark, base_dir)))


def launch_extract_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Land the export as a current-state table keyed by launch_id, newest
    revision winning; rerunnable and order-free. Returns the table."""
    path = out_dir or work_path(spark, "launch_state", base_dir)
    schema = SCHEMAS["launches"]
    incoming = spark.read.schema(schema).parquet(os.path.join(base_dir, "launches.parquet"))
    merge_latest(spark, incoming, path, "launch_id", [F.col("modified_at").desc()], buckets)
    return current_state(spark, path, schema)


def launch_quality_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current launch records the OTL jobs drop, one row per failed check,
    written as a quarantine table for data owners; the passing records are
    what ``live_launches`` hands on to the measures."""
    path = out_dir or work_path(spark, "launch_quarantine", base_dir)
    q = L.quarantine(current_revisions(_launches(spark, base_dir)))
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def launch_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of launch delay per region and
    plan year."""
    return L.delay_quantiles(L.live_launches(_launches(spark, base_dir)))


# ---------------------------------------------------------------- OTL measures

def otl_worldwide_monthly(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return L.worldwide_monthly(_rows(spark, base_dir, as_of), as_of)


def otl_worldwide_trend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Monthly worldwide rates with five trailing months; the period's rows
    are published behind the close-day gate."""
    trend = L.worldwide_trend(L.worldwide_monthly(_rows(spark, base_dir, as_of), as_of), as_of)
    return _publish_if_open(spark, base_dir, "worldwide_trend", trend, as_of, out_dir)


def otl_worldwide_ytd(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    ytd = L.worldwide_ytd(_rows(spark, base_dir, as_of), as_of)
    return _publish_if_open(spark, base_dir, "worldwide_ytd", ytd, as_of, out_dir)


def otl_brand_monthly(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return L.brand_monthly(_cube(spark, base_dir, as_of))


def pool_fanout(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each pool's monthly counts given to every member brand."""
    fan = L.pool_fanout(_cube(spark, base_dir, as_of), ["plan_month"])
    return fan.select(
        "pool", "metric", F.date_format("plan_month", "yyyyMM").alias("fiscal_month"), "brand", "hits", "total"
    )


def otl_brand_trend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    trend = L.brand_trend(L.brand_monthly(_cube(spark, base_dir, as_of)), as_of)
    return _publish_if_open(spark, base_dir, "brand_trend", trend, as_of, out_dir)


def otl_brand_ytd(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    ytd = L.brand_ytd(_cube(spark, base_dir, as_of), as_of)
    return _publish_if_open(spark, base_dir, "brand_ytd", ytd, as_of, out_dir)


def otl_country_monthly(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    monthly = L.country_monthly(_rows(spark, base_dir, as_of))
    return _publish_if_open(spark, base_dir, "country_monthly", monthly, as_of, out_dir)


def otl_country_ytd(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return L.country_ytd(_rows(spark, base_dir, as_of), as_of)


# ---------------------------------------------------------------- publishing

def close_day_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run dates on which publication is allowed, with the period each
    publishes."""
    return P.close_days(_calendar(spark, base_dir))


def otl_publish_run(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The whole OTL publication for one run date."""
    root = out_dir or work_path(spark, "otl_publish", base_dir)
    return P.publish_run(spark, _launches(spark, base_dir), _calendar(spark, base_dir), as_of, root)


def otl_catalog_publish(spark: SparkSession, database: str, year: int = 2024) -> DataFrame:
    """Publish every close day of ``year`` into five tables of the catalog
    database that holds ``launches`` and ``close_calendar``; returns what they
    hold then."""
    days = P.close_days(spark.table(f"{database}.close_calendar")).filter(F.year("calendar_date") == year)
    P.publish_to_catalog(spark, database, [r["calendar_date"] for r in days.select("calendar_date").collect()])
    return P.published_rates(spark, database)


def launch_cube_refresh(spark: SparkSession, base_dir: str, start=_dt.date(2024, 1, 1), out_dir: str | None = None) -> DataFrame:
    """Launch counts kept current as revisions arrive: all rows modified before
    ``start`` first, then those of one calendar month after the other. Each batch
    counts only the launches it touches. Batches applied by an earlier run are
    not applied again, so a stopped run goes on where it was."""
    start = as_date(start)
    tables = open_counts(spark, out_dir or work_path(spark, "launch_counts", base_dir, str(start)))
    modified = F.col("modified_at")
    month = F.when(modified < F.lit(start).cast("timestamp_ntz"), "").otherwise(F.date_format(modified, "yyyyMM"))
    waiting = _launches(spark, base_dir).withColumn("batch", month).filter(
        F.col("batch").isNotNull() if tables.note is None else F.col("batch") > tables.note)
    first = {""} if tables.note is None else set()
    apply_batches(tables, waiting, lambda found: {label: label or None for label in sorted(first.union(found))})
    return current_counts(tables)


def replace_period_publish(spark: SparkSession, base_dir: str, year: int = 2024,
                           rerun_as_of=_dt.date(2024, 11, 14), out_dir: str | None = None) -> DataFrame:
    """Publish monthly worldwide rates for every close day of ``year``, then
    once more for ``rerun_as_of``; returns the table after all runs."""
    path = out_dir or work_path(spark, "worldwide_monthly", base_dir)
    days = P.close_days(_calendar(spark, base_dir)).filter(F.year("calendar_date") == year)
    run_dates = [r["calendar_date"] for r in days.orderBy("calendar_date").select("calendar_date").collect()]
    run_dates.append(as_date(rerun_as_of))
    P.replace_period_runs(spark, _launches(spark, base_dir), run_dates, path)
    return read_partitioned(spark, path, P.MONTHLY_SCHEMA).drop("period")


# Close days whose publications are replayed by default.
FIRST_CLOSE_DAY, LAST_CLOSE_DAY = _dt.date(2021, 2, 1), _dt.date(2024, 12, 31)


def otl_backfill_history(spark: SparkSession, base_dir: str, first_day=FIRST_CLOSE_DAY, last_day=LAST_CLOSE_DAY,
                         out_dir: str | None = None) -> DataFrame:
    """Replay the worldwide trend publication for every close day in the
    range, each seeing only the revisions known before it. Every period is
    written once into the trend history table; close days already written are
    not computed again. Returns the table's rows of the range."""
    path = out_dir or work_path(spark, "worldwide_trend_history", base_dir)
    days = P.close_days_between(_calendar(spark, base_dir), first_day, last_day)
    if not days:
        return spark.createDataFrame([], P.TREND_SCHEMA).drop("period")
    done = completed(spark, path)
    todo = {p: d for p, d in days.items() if p not in done}
    if todo:
        rows = P.backfill_worldwide_trend(_launches(spark, base_dir), todo)
        write_partitions(rows.withColumn("period", F.col("fiscal_month")), path, ["period"])
        mark_completed(spark, path, sorted(todo))
    return read_partitioned(spark, path, P.TREND_SCHEMA).filter(F.col("period").isin(*days)).drop("period")


def otl_restatement_report(spark: SparkSession, base_dir: str, first_day=FIRST_CLOSE_DAY, last_day=LAST_CLOSE_DAY) -> DataFrame:
    """What late revisions changed: each month's on-time rate as published on
    its close day and as it reads now, with the launches that came, went or
    changed between hit and miss."""
    days = P.close_days_between(_calendar(spark, base_dir), first_day, last_day)
    return P.restatements(_launches(spark, base_dir), days)


def otl_miss_drivers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, top: int = 20) -> DataFrame:
    """The brands, countries, source systems and their combinations that pull
    the worldwide on-time rate down most, per metric and month."""
    source_system = L.recode_source_system(F.col("source_system")).alias("source_system")
    rows = L.metric_rows(L.live_launches(_launches(spark, base_dir)), as_of, source_system)
    return miss_drivers(reliable_checkpoint(slice_counts(rows)), top)
