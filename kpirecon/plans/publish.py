"""Publishing OTL results one period at a time behind the close-day gate.

A run on date ``as_of`` publishes the period before it, and only on the
fiscal close day (the fiscal month's start plus ten days). Each target table
is partitioned by ``period``; a run replaces its own period and nothing else,
so a rerun leaves the tables unchanged.
"""

from __future__ import annotations

import datetime as _dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpirecon.functions.months import as_date, month_index, period_before, period_start, yyyymm
from kpirecon.functions.numbers import pct_half_up
from kpirecon.functions.text import live_row
from kpirecon.operators.revisions import latest_per_key
from kpirecon.plans import launches as L
from kpirecon.session import bounded_broadcast, reliable_checkpoint
from kpirecon.sources.catalog import replace_table_partition
from kpirecon.sources.sinks import replace_partition

CLOSE_DAY_OFFSET = 10


def close_days(calendar: DataFrame) -> DataFrame:
    """Calendar dates that equal their fiscal month start plus ten days, with
    the period a run on that date publishes."""
    return calendar.filter(
        F.col("calendar_date") == F.date_add("month_start_date", CLOSE_DAY_OFFSET)
    ).select(
        "calendar_date", "month_start_date", "fiscal_period",
        yyyymm(F.add_months(F.col("calendar_date"), -1)).alias("period"),
    )


def gate_is_open(calendar: DataFrame, as_of) -> bool:
    """Whether a run on ``as_of`` may publish. Looks up one calendar row;
    raises when the date has no calendar row."""
    day = as_date(as_of)
    hit = (
        calendar.filter(F.col("calendar_date") == F.lit(day))
        .select((F.col("calendar_date") == F.date_add("month_start_date", CLOSE_DAY_OFFSET)).alias("open"))
        .take(1)
    )
    if not hit:
        raise LookupError(f"run date {day} has no row in the close calendar; cannot decide the publication gate")
    return bool(hit[0]["open"])


TARGETS = ["worldwide_trend", "worldwide_ytd", "brand_trend", "brand_ytd", "country_monthly"]


def otl_targets(cube: DataFrame, as_of) -> dict[str, DataFrame]:
    """All OTL results for one run date, computed from one launch cube."""
    monthly = L.worldwide_monthly(cube, as_of)
    return {
        "worldwide_trend": L.worldwide_trend(monthly, as_of),
        "worldwide_ytd": L.worldwide_ytd(cube, as_of),
        "brand_trend": L.brand_trend(L.brand_monthly(cube), as_of),
        "brand_ytd": L.brand_ytd(cube, as_of),
        "country_monthly": L.country_monthly(cube),
        "country_ytd": L.country_ytd(cube, as_of),
    }


def publish_run(spark: SparkSession, launches: DataFrame, calendar: DataFrame, as_of, out_root: str) -> DataFrame:
    """Run the OTL publication for one run date.

    The export is read once into the launch cube, which is checkpointed to
    the shared folder so the five targets reuse it and survive lost
    executors. With the gate open each target's period rows replace that
    period in ``out_root/<target>`` (an empty result clears it); with the
    gate shut nothing is written. Country YTD is computed but not written.
    Returns one row per target with the rows written.
    """
    day = as_date(as_of)
    period = period_before(day)
    open_ = gate_is_open(calendar, day)
    results = []
    if open_:
        cube = reliable_checkpoint(L.launch_cube(L.metric_rows(L.live_launches(launches), day)))
        targets = otl_targets(cube, day)

        def publish(name: str) -> tuple:
            rows = targets[name].filter(F.col("fiscal_month") == period)
            path = os.path.join(out_root, name)
            replace_partition(rows, path, "period", period)
            written = spark.read.parquet(os.path.join(path, f"period={period}")).count()
            return (name, period, True, written)

        # The five targets are independent once the cube is stored, so their
        # writes run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
            results = list(pool.map(publish, TARGETS))
    else:
        results = [(name, period, False, 0) for name in TARGETS]
    schema = "target string, period string, gate_open boolean, rows_written bigint"
    return spark.createDataFrame(results, schema)


def publish_to_catalog(spark: SparkSession, database: str, run_dates: list[_dt.date]) -> None:
    """Run the publication for each of ``run_dates`` in order, from the catalog
    tables ``launches`` and ``close_calendar`` of ``database`` into five more
    tables there. Each open run replaces its period in every table, so running a
    day again, or all days after a stop, changes nothing.

    A run sees the plan months closed before it. So one launch cube, cut off
    at the last run, serves them all; each run takes its months of it.
    """
    days = sorted(d for d in map(as_date, run_dates) if gate_is_open(spark.table(f"{database}.close_calendar"), d))
    if not days:
        return
    cube = reliable_checkpoint(L.launch_cube(L.metric_rows(L.live_launches(spark.table(f"{database}.launches")), days[-1])))
    for day in days:
        period = period_before(day)
        targets = otl_targets(cube.filter(F.col("plan_month") < F.lit(day.replace(day=1))), day)

        def publish(name: str) -> None:
            rows = targets[name].filter(F.col("fiscal_month") == period).withColumn("snapshot_date", F.lit(day))
            replace_table_partition(rows, f"{database}.{name}", "period", period)

        with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
            list(pool.map(publish, TARGETS))


def published_rates(spark: SparkSession, database: str) -> DataFrame:
    """Every row of the five published tables, read by name: ``target``,
    ``fiscal_month``, ``metric``, ``pool``, ``country_code``, ``country_name``,
    ``rate`` and the day that wrote it."""
    names = {"worldwide_trend": "metric", "worldwide_ytd": "metric", "brand_trend": "metric_id", "brand_ytd": "metric_id",
             "country_monthly": "kpi_name"}
    parts = []
    for target, metric in names.items():
        table = spark.table(f"{database}.{target}")
        own = [F.col(c) if c in table.columns else F.lit("").alias(c) for c in ("pool", "country_code", "country_name")]
        parts.append(table.select(F.lit(target).alias("target"), "fiscal_month", F.col(metric).alias("metric"), *own,
                                  F.col("rate").cast("decimal(13,2)").alias("rate"), "snapshot_date"))
    return reduce(DataFrame.unionByName, parts)


def replace_period_runs(spark: SparkSession, launches: DataFrame, run_dates: list, out_path: str) -> None:
    """Publish worldwide monthly rates for each run date in order, each run
    replacing only its own period.

    A period's monthly rows do not depend on the run date beyond its stamp,
    so the rates are computed once (for the latest run date, which closes
    every earlier period) and checkpointed; each run then writes its period.
    """
    days = [as_date(d) for d in run_dates]
    latest = max(days)
    monthly = L.worldwide_monthly(L.launch_cube(L.metric_rows(L.live_launches(launches), latest)), latest)
    monthly = reliable_checkpoint(monthly.drop("snapshot_date"))
    for day in days:
        period = period_before(day)
        rows = monthly.filter(F.col("fiscal_month") == period).withColumn("snapshot_date", F.lit(day))
        replace_partition(rows, out_path, "period", period)


def close_days_between(calendar: DataFrame, first_day, last_day) -> dict[str, _dt.date]:
    """Close day of each period published in [first_day, last_day]: one a
    fiscal month, so a bounded list."""
    days = close_days(calendar).filter(F.col("calendar_date").between(F.lit(as_date(first_day)), F.lit(as_date(last_day))))
    return {r["period"]: r["calendar_date"] for r in days.select("period", "calendar_date").orderBy("calendar_date").collect()}


# Stands for the close day after the last one of a range.
_LATER = _dt.date(9999, 12, 31)


def revision_spans(launches: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Each launch's revisions that some run on ``days`` sees as current, with
    the first such day (``seen_from``) and the first day on which a newer one
    is current (``seen_until``, NULL for the newest revision of all).

    Only the newest revision per launch and day is kept; that cut runs inside
    each map task before the shuffle, so a launch with very many revisions
    still sends at most one row per day.
    """
    later = F.filter(F.array(*[F.lit(d) for d in days]).cast("array<date>"), lambda d: d.cast("timestamp_ntz") > F.col("modified_at"))
    tagged = launches.withColumn("seen_from", F.coalesce(F.array_min(later), F.lit(_LATER)))
    newest = latest_per_key(tagged, ["launch_id", "seen_from"], [F.col("modified_at").desc()])
    return newest.withColumn("seen_until", F.lead("seen_from").over(Window.partitionBy("launch_id").orderBy("seen_from")))


def _counted_spans(launches: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Metric rows of the revisions that enter the worldwide counts."""
    spans = revision_spans(launches, days)
    live = spans.filter(live_row(F.col("on_hold"), F.col("plan_cancelled")) & (F.col("original_record") == 1))
    return live.select("launch_id", "seen_from", "seen_until", F.inline(L.launch_metrics())).filter(
        F.col("counted") & F.col("plan_month").isNotNull())


def _seen_on(day: Column) -> Column:
    return (day >= F.col("seen_from")) & (F.col("seen_until").isNull() | (day < F.col("seen_until")))


def backfill_worldwide_trend(launches: DataFrame, days: dict[str, _dt.date]) -> DataFrame:
    """The worldwide trend that the run on each close day of ``days`` (by
    period) would have published, seeing only revisions modified before it.

    Rather than rerunning the job per day, every revision gets the span of
    close days that see it. Each of its metric rows is routed to the close days
    whose trend window (the period and the five months before) holds its plan
    month, at most six, by a join on the period. One aggregation and one window
    give every day's published rows.
    """
    spark = launches.sparkSession
    if not days:
        return spark.createDataFrame([], TREND_SCHEMA).drop("period")
    runs = spark.createDataFrame([(d, period_start(p)) for p, d in days.items()], "snapshot_date date, period_month date")
    rows = _counted_spans(launches, list(days.values())).withColumn(
        "period_month", F.explode(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda k: F.add_months("plan_month", k))))
    routed = rows.join(bounded_broadcast(runs), on="period_month", how="inner").filter(_seen_on(F.col("snapshot_date")))
    counts = routed.groupBy("snapshot_date", "period_month", "metric", "plan_month").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("total")
    ).withColumn("rate", pct_half_up(F.col("hits"), F.col("total"), 1))
    w = Window.partitionBy("snapshot_date", "metric").orderBy(month_index(F.col("plan_month")))
    out = counts
    for k in range(1, 6):
        out = out.withColumn(
            f"prev{k}",
            F.coalesce(F.max("rate").over(w.rangeBetween(-k, -k)), F.lit(0).cast("decimal(13,1)")),
        )
    return out.filter(F.col("plan_month") == F.col("period_month")).select(
        F.concat("metric", F.lit("-WW")).alias("metric"),
        yyyymm(F.col("plan_month")).alias("fiscal_month"),
        "rate", "prev1", "prev2", "prev3", "prev4", "prev5", "snapshot_date",
    )


def restatements(launches: DataFrame, days: dict[str, _dt.date]) -> DataFrame:
    """How each published month reads now: per metric and period of ``days``,
    the launches counted by the run on its close day against those counted with
    every revision known today.

    Both sets come from the same revision spans. A metric row is in the
    published set of its plan month if that month's close day lies in its span,
    and in the current set if its revision is the newest. Rows stay partitioned
    by launch until the sets are compared, so the export is shuffled once.
    """
    if not days:
        return launches.sparkSession.createDataFrame([], "metric string, fiscal_month string, published_total long, current_total long, "
                                                         "published_rate decimal(13,1), current_rate decimal(13,1), added long, removed long, restated long")
    close_day = F.create_map(*[x for p, d in days.items() for x in (F.lit(period_start(p)), F.lit(d))])
    rows = _counted_spans(launches, list(days.values())).withColumn("close_day", F.try_element_at(close_day, F.col("plan_month")))
    published = F.max(F.when(_seen_on(F.col("close_day")), F.col("hits")))
    current = F.max(F.when(F.col("seen_until").isNull(), F.col("hits")))
    pairs = rows.filter(F.col("close_day").isNotNull()).groupBy("launch_id", "metric", "plan_month").agg(
        published.alias("was"), current.alias("now"))
    was, now = F.col("was"), F.col("now")
    counts = pairs.filter(was.isNotNull() | now.isNotNull()).groupBy("metric", "plan_month").agg(
        F.count("was").alias("published_total"), F.count("now").alias("current_total"),
        F.sum("was").alias("was_hits"), F.sum("now").alias("now_hits"),
        F.count_if(was.isNull()).alias("added"), F.count_if(now.isNull()).alias("removed"), F.count_if(was != now).alias("restated"),
    )
    return counts.select(
        F.concat("metric", F.lit("-WW")).alias("metric"), yyyymm(F.col("plan_month")).alias("fiscal_month"), "published_total", "current_total",
        pct_half_up(F.col("was_hits"), F.col("published_total"), 1).alias("published_rate"),
        pct_half_up(F.col("now_hits"), F.col("current_total"), 1).alias("current_rate"), "added", "removed", "restated",
    )


TREND_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("fiscal_month", T.StringType()),
    T.StructField("rate", T.DecimalType(13, 1)),
    *[T.StructField(f"prev{k}", T.DecimalType(13, 1)) for k in range(1, 6)],
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("period", T.StringType()),
])

MONTHLY_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("fiscal_month", T.StringType()),
    T.StructField("hits", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("rate", T.DecimalType(13, 1)),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("period", T.StringType()),
])
