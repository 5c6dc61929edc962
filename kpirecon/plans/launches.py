"""On-time launch (OTL) measures from the launch tracker export.

Two metrics come from one scan: OTL-DC (product availability: DC plan date
and DC status, every row) and OTL-G15 (first sales: sales plan date and launch
status, rows whose G15 flag is exactly ``Yes``). Every launch row is turned
into its two metric rows with one ``inline`` and counted with conditional
aggregates, so the export is read once for both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpirecon.functions.months import as_date, period_before, period_start, yyyymm
from kpirecon.functions.numbers import pct_half_up
from kpirecon.functions.text import live_row, normalize_sku, on_time, upper_trim
from kpirecon.operators.revisions import current_revisions
from kpirecon.operators.trailing import trailing_months

# Recoding of bracketed manufacturing source systems; other values stay as they are.
SOURCE_SYSTEMS = {
    "[Mfg Northgate]": "NORTHGATE",
    "[Mfg Harrow]": "HARROW",
    "[Mfg Eastvale]": "EASTVALE",
    "[Mfg Lindell]": "LINDELL",
    "[Mfg Corran]": "CORRAN",
}

# Report labels of the country table.
COUNTRY_KPI_NAMES = {"OTL-DC": "On-Time Launch (DC)", "OTL-G15": "On-Time Launch (G15)"}
COUNTRY_LABELS = {"item_name": "", "target_interpretation": "Green: >= target", "uom": "%", "frequency": "month"}

UNPOOLED_LABEL = "null"
DEFAULT_AS_OF = _dt.date(2024, 11, 14)


# ---------------------------------------------------------------- row filters

def drop_cancelled(launches: DataFrame) -> DataFrame:
    """Remove rows on hold or with a cancelled plan; a NULL flag also removes
    the row. Copies stay copies."""
    return launches.filter(live_row(F.col("on_hold"), F.col("plan_cancelled")))


def closed_periods(launches: DataFrame, as_of, date_col: str = "dc_plan_date", originals_only: bool = True) -> DataFrame:
    """Keep rows planned before the first day of ``as_of``'s month (no lower
    bound; NULL dates drop), optionally original records only."""
    cutoff = as_date(as_of).replace(day=1)
    out = launches.filter(F.col(date_col) < F.lit(cutoff))
    if originals_only:
        out = out.filter(F.col("original_record") == 1)
    return out


def is_pooled(pool: Column) -> Column:
    """A row is pooled when its pool is neither NULL nor ''; spaces count."""
    return pool.isNotNull() & (pool != "")


def split_pooled(launches: DataFrame) -> DataFrame:
    """Keep what each branch counts: every unpooled row, and pooled rows only
    when they are original records. Adds the ``pooled`` tag."""
    pooled = is_pooled(F.col("pool"))
    return launches.withColumn("pooled", pooled).filter(
        ~F.col("pooled") | (F.col("original_record") == 1)
    )


# ---------------------------------------------------------------- conforming

def live_launches(launches: DataFrame) -> DataFrame:
    """Current revision of each launch record, minus on-hold and cancelled ones."""
    return drop_cancelled(current_revisions(launches))


def recode_source_system(col: Column) -> Column:
    mapping = F.create_map(*[x for k, v in SOURCE_SYSTEMS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, col), col)


def conform(live: DataFrame) -> DataFrame:
    """Conformed launch records: normalised SKU, recoded source system, month
    keys and on-time flags for both metrics."""
    return live.select(
        "launch_id",
        normalize_sku(F.col("material_number")).alias("sku"),
        F.coalesce("sku_count", F.lit(0)).alias("sku_count"),
        recode_source_system(F.col("source_system")).alias("source_system"),
        upper_trim(F.col("country_code")).alias("country_code"),
        "brand",
        "original_record",
        yyyymm(F.col("dc_plan_date")).alias("dc_month"),
        yyyymm(F.col("sales_plan_date")).alias("sales_month"),
        on_time(F.col("dc_status")).alias("dc_on_time"),
        on_time(F.col("launch_status")).alias("launch_on_time"),
    )


def launch_metrics() -> Column:
    """What a launch row says about each metric: an array of ``metric``,
    ``plan_month``, ``hits`` (1 when on time) and ``counted`` (the G15 metric
    needs the flag ``Yes``)."""
    return F.array(
        F.struct(
            F.lit("OTL-DC").alias("metric"),
            F.trunc("dc_plan_date", "MM").alias("plan_month"),
            on_time(F.col("dc_status")).cast("long").alias("hits"),
            F.lit(True).alias("counted"),
        ),
        F.struct(
            F.lit("OTL-G15").alias("metric"),
            F.trunc("sales_plan_date", "MM").alias("plan_month"),
            on_time(F.col("launch_status")).cast("long").alias("hits"),
            F.coalesce(F.col("g15") == "Yes", F.lit(False)).alias("counted"),
        ),
    )


def metric_rows(live: DataFrame, as_of, *more: Column) -> DataFrame:
    """Two rows per launch, one per metric, for plan months up to the period
    (the month before ``as_of``); NULL plan dates drop.

    ``hits`` is 1 for an on-time row and ``total`` is 1, so these rows and
    their aggregate ``launch_cube`` are summed the same way. ``counted`` tells
    whether the row enters that metric's counts (G15 needs the flag ``Yes``);
    uncounted rows still show pool membership. ``more`` are further columns
    to keep.
    """
    cutoff = as_date(as_of).replace(day=1)
    return (
        live.select(
            upper_trim(F.col("brand")).alias("brand"),
            "pool",
            upper_trim(F.col("country_code")).alias("country_code"),
            "country_name",
            "original_record",
            *more,
            F.inline(launch_metrics()),
        )
        .filter(F.col("plan_month") < F.lit(cutoff))
        .withColumn("pooled", is_pooled(F.col("pool")))
        .withColumn("total", F.lit(1).cast("long"))
    )


CUBE_KEYS = ["metric", "plan_month", "brand", "pool", "pooled", "country_code", "country_name",
             "original_record", "counted"]


def launch_cube(rows: DataFrame) -> DataFrame:
    """Hits and rows per metric, month, brand, pool, country, original flag
    and counted flag. Every OTL measure is a sum over this cube, so one scan
    of the export feeds all of them and only the cube (far smaller than the
    export) needs to be kept between them."""
    return rows.groupBy(*CUBE_KEYS).agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))


def _year_range(rows: DataFrame, as_of) -> tuple[DataFrame, str]:
    period = period_before(as_date(as_of))
    first = period_start(period).replace(month=1)
    return rows.filter(F.col("plan_month") >= F.lit(first)), period


def _counts(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))


def _originals(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("counted") & (F.col("original_record") == 1))


# ---------------------------------------------------------------- worldwide

def worldwide_monthly(rows: DataFrame, as_of) -> DataFrame:
    """Worldwide rate per metric and closed plan month, originals only."""
    counts = _counts(_originals(rows), ["metric", "plan_month"])
    return counts.select(
        F.concat("metric", F.lit("-WW")).alias("metric"),
        yyyymm(F.col("plan_month")).alias("fiscal_month"),
        "hits", "total",
        pct_half_up(F.col("hits"), F.col("total"), 1).alias("rate"),
        F.lit(as_date(as_of)).alias("snapshot_date"),
    )


def worldwide_trend(monthly: DataFrame, as_of) -> DataFrame:
    """Monthly rates with the rates of the five previous calendar months."""
    trend = trailing_months(monthly.select("metric", "fiscal_month", "rate"), ["metric"], "fiscal_month", "rate")
    return trend.withColumn("snapshot_date", F.lit(as_date(as_of)))


def worldwide_ytd(rows: DataFrame, as_of) -> DataFrame:
    """Year-to-date rate per metric over January of the period's year through
    the period, stamped with the period."""
    in_year, period = _year_range(_originals(rows), as_of)
    counts = _counts(in_year, ["metric"])
    return counts.select(
        F.concat("metric", F.lit("-WW")).alias("metric"),
        F.lit(period).alias("fiscal_month"),
        "hits", "total",
        pct_half_up(F.col("hits"), F.col("total"), 1).alias("rate"),
        F.lit(as_date(as_of)).alias("snapshot_date"),
    )


# ---------------------------------------------------------------- brands

def pool_fanout(rows: DataFrame, month_keys: list) -> DataFrame:
    """Each pool's counts (original counted rows) given to every brand with
    any pooled row in that pool and metric month, original or not, counted
    or not. Members are made distinct before the join, so the join never
    multiplies raw rows; pools without counted rows give no members."""
    pooled = rows.filter(F.col("pooled"))
    counts = _counts(_originals(pooled), ["pool", "metric", *month_keys])
    members = pooled.select("pool", "metric", *month_keys, "brand").distinct()
    return members.join(counts, on=["pool", "metric", *month_keys], how="inner")


def _brand_rates(rows: DataFrame, month_keys: list) -> DataFrame:
    unpooled = _counts(
        rows.filter(~F.col("pooled") & F.col("counted")), ["brand", "metric", *month_keys]
    ).withColumn("pool", F.lit(UNPOOLED_LABEL))
    fanned = pool_fanout(rows, month_keys)
    return unpooled.unionByName(fanned).withColumn(
        "metric_id", F.concat("brand", F.lit("-"), "metric")
    ).withColumn("rate", pct_half_up(F.col("hits"), F.col("total"), 1))


def brand_monthly(rows: DataFrame) -> DataFrame:
    """Rate per metric id, pool and closed month. Unpooled brands count their
    own rows, originals or not; pooled brands share their pool's rate."""
    rates = _brand_rates(rows, ["plan_month"])
    return rates.select(
        "metric_id", "brand", "pool", yyyymm(F.col("plan_month")).alias("fiscal_month"),
        "hits", "total", "rate",
    )


def brand_trend(monthly: DataFrame, as_of) -> DataFrame:
    """Brand monthly rates with the five previous calendar months, per metric
    id and pool."""
    base = monthly.select("metric_id", "brand", "pool", "fiscal_month", "rate")
    trend = trailing_months(base, ["metric_id", "pool"], "fiscal_month", "rate")
    return trend.withColumn("snapshot_date", F.lit(as_date(as_of)))


def brand_ytd(rows: DataFrame, as_of) -> DataFrame:
    """Brand rates over January of the period's year through the period; pool
    membership is judged over the same months."""
    in_year, period = _year_range(rows, as_of)
    rates = _brand_rates(in_year, [])
    return rates.select(
        "metric_id", "brand", "pool", F.lit(period).alias("fiscal_month"),
        "hits", "total", "rate", F.lit(as_date(as_of)).alias("snapshot_date"),
    )


# ---------------------------------------------------------------- countries

def _country_rows(counts: DataFrame, fiscal_month: Column) -> DataFrame:
    names = F.create_map(*[x for k, v in COUNTRY_KPI_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return counts.select(
        names[F.col("metric")].alias("kpi_name"),
        fiscal_month.alias("fiscal_month"),
        "country_code", "country_name",
        (F.col("hits") * F.lit(100)).cast("decimal(13,0)").alias("hits_x100"),
        "total",
        pct_half_up(F.col("hits"), F.col("total"), 2).alias("rate"),
        *[F.lit(v).alias(k) for k, v in COUNTRY_LABELS.items()],
    )


def country_monthly(rows: DataFrame) -> DataFrame:
    """Counts and rate per country, metric and closed month, originals only;
    stores hits x 100 as the report does."""
    counts = _counts(_originals(rows), ["metric", "plan_month", "country_code", "country_name"])
    return _country_rows(counts, yyyymm(F.col("plan_month")))


def country_ytd(rows: DataFrame, as_of) -> DataFrame:
    """Country counts and rate over the period's year, stamped with the period."""
    in_year, period = _year_range(_originals(rows), as_of)
    counts = _counts(in_year, ["metric", "country_code", "country_name"])
    return _country_rows(counts, F.lit(period))


# ---------------------------------------------------------------- data quality

# Checks a current launch record must pass to enter the OTL measures: the
# columns each check needs to be present.
QUARANTINE_CHECKS = {
    "null_flag": ["on_hold", "plan_cancelled"],
    "null_original": ["original_record"],
    "null_dc_plan": ["dc_plan_date"],
    "null_sales_plan": ["sales_plan_date"],
    "null_status": ["dc_status", "launch_status"],
}


def quarantine(current: DataFrame) -> DataFrame:
    """One row per current record and failed check, so data owners can see
    what the OTL measures silently drop."""

    def failed(cols: list[str]) -> Column:
        cond = F.col(cols[0]).isNull()
        for c in cols[1:]:
            cond = cond | F.col(c).isNull()
        return cond

    checks = F.array(*[F.when(failed(cols), F.lit(name)) for name, cols in QUARANTINE_CHECKS.items()])
    return current.select(
        "launch_id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check"), "modified_at"
    )


def delay_quantiles(live: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of first-sales delay in days
    per region and plan year. ``percentile_approx`` keeps a bounded sketch per
    group and merges partial sketches, so no group is ever gathered whole."""
    delays = live.filter(
        F.col("sales_actual_date").isNotNull() & F.col("sales_plan_date").isNotNull()
    ).select(
        F.coalesce("region", F.lit("UNKNOWN")).alias("region"),
        F.year("sales_plan_date").alias("plan_year"),
        F.datediff("sales_actual_date", "sales_plan_date").alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return delays.groupBy("region", "plan_year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "region", "plan_year", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )
