"""Supply KPIs: schedule attainment, batch performance, issue counts,
stock-outs and supplier OTIF, for any set of reporting periods at once.

Every KPI takes a ``periods`` frame (``period`` yyyyMM, ``period_start``,
``period_year``; see ``functions.months.periods_frame``). A fact of month m
counts toward the year-to-date (YTD) of every requested period p of the same
year with m <= p, and toward the month (MTD) of p = m. The periods are a small
broadcast list joined on the year, so one pass over the facts serves one
period or a whole history, and partial aggregates are combined map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpirecon.functions.months import month_from_label, month_from_name_and_year, period_range, yyyymm
from kpirecon.functions.numbers import pct_half_even, percent_text, ratio_half_up
from kpirecon.functions.text import collapse_whitespace, upper_trim
from kpirecon.operators.lookups import attach_brand_platform
from kpirecon.session import bounded_broadcast, checked_broadcast

HORIZONS = ["YTD", "MTD"]
COMBINED_CATEGORY = "LM & SM"
STOCKOUT_CATEGORIES = ["WW", "NA", "EMEA", "APAC", "LATAM"]
LARGE_MOLECULE_CODE = "LM"
ISSUE_PLATFORMS = ["Large Molecule", "Small Molecule"]
ISSUE_LEVEL = "LEVEL 2"
ATTAINED = "Attained"


def attach_periods(facts: DataFrame, month_col: str, periods: DataFrame) -> DataFrame:
    """Give each row every requested period whose YTD it counts toward (same
    year, period on or after the row's month), with ``is_mtd`` set where the
    month is the period itself. ``month_col`` holds month starts. Callers pass
    monthly sums, so that facts are not copied once for every period."""
    p = bounded_broadcast(periods.select("period", "period_start", "period_year"))  # months
    joined = facts.join(
        p,
        (F.year(facts[month_col]) == p["period_year"]) & (facts[month_col] <= p["period_start"]),
        "inner",
    )
    return joined.withColumn("is_mtd", F.col(month_col) == F.col("period_start"))


def _year_filter(facts: DataFrame, month_col: str, periods: DataFrame) -> DataFrame:
    """Cheap pre-filter: only facts from years some period needs."""
    years = bounded_broadcast(periods.select(F.col("period_year").alias("_year")).distinct())  # years
    return facts.join(years, F.year(facts[month_col]) == years["_year"], "left_semi")


def horizon_rows(df: DataFrame, keys: list[str], ytd: Column, mtd: Column, extra: dict | None = None) -> DataFrame:
    """Two rows per key: horizon YTD with ``ytd`` and MTD with ``mtd``."""
    extra = extra or {}
    rows = F.array(
        F.struct(F.lit("YTD").alias("horizon"), ytd.alias("value"),
                 *[v[0].alias(k) for k, v in extra.items()]),
        F.struct(F.lit("MTD").alias("horizon"), mtd.alias("value"),
                 *[v[1].alias(k) for k, v in extra.items()]),
    )
    return df.select(*keys, F.inline(rows))


# ---------------------------------------------------------------- schedule

def schedule_rows(schedule: DataFrame, sites: DataFrame) -> DataFrame:
    """Readable schedule facts with their platform: month labels parsed, site
    labels cleaned and matched to the site master; unknown sites and NULL
    platforms drop."""
    master = checked_broadcast(sites.select(F.col("site_name").alias("clean_site"), "platform"))
    facts = schedule.select(
        month_from_label(F.col("month_label")).alias("month"),
        collapse_whitespace(F.col("site")).alias("clean_site"),
        "attainment",
    ).filter(F.col("month").isNotNull())
    return facts.join(master, on="clean_site", how="inner").filter(F.col("platform").isNotNull())


def _mean_pct(total: Column, count: Column) -> Column:
    """100 x sum / non-NULL count, half-even to one decimal; 0 when empty."""
    return F.when(count > 0, F.bround(F.lit(100.0) * total / count, 1)).otherwise(F.lit(0.0))


def schedule_attainment(schedule: DataFrame, sites: DataFrame, periods: DataFrame) -> DataFrame:
    """Mean schedule attainment in percent per platform, YTD and MTD."""
    monthly = _year_filter(schedule_rows(schedule, sites), "month", periods).groupBy("month", "platform").agg(
        F.sum("attainment").alias("s"), F.count("attainment").alias("c"))
    sums = attach_periods(monthly, "month", periods).groupBy("period", F.col("platform").alias("category")).agg(
        F.sum("s").alias("s_ytd"),
        F.sum("c").alias("c_ytd"),
        F.sum(F.when(F.col("is_mtd"), F.col("s"))).alias("s_mtd"),
        F.sum(F.when(F.col("is_mtd"), F.col("c")).otherwise(0)).alias("c_mtd"),
    )
    out = horizon_rows(sums, ["period", "category"],
                    _mean_pct(F.col("s_ytd"), F.col("c_ytd")), _mean_pct(F.col("s_mtd"), F.col("c_mtd")))
    return out.withColumn("raw", percent_text(F.col("value")))


def schedule_attainment_history(schedule: DataFrame, sites: DataFrame) -> DataFrame:
    """Monthly schedule attainment per platform over all months."""
    rows = schedule_rows(schedule, sites)
    sums = rows.groupBy(yyyymm(F.col("month")).alias("month"), F.col("platform").alias("category")).agg(
        F.sum("attainment").alias("s"), F.count("attainment").alias("c")
    )
    value = _mean_pct(F.col("s"), F.col("c"))
    return sums.select("month", "category", value.alias("value"), percent_text(value).alias("raw"))


# ---------------------------------------------------------------- batches

def batch_rows(batches: DataFrame, brand_lookup: DataFrame, sites: DataFrame) -> DataFrame:
    """Batch results of large-molecule brands at known sites, one row per
    batch (exact copies of a row count once)."""
    facts = batches.select(
        "batch_id",
        F.try_to_date(F.col("reporting_month").cast("string"), "yyyyMM").alias("month"),
        "site", "brand", "status",
    ).filter(F.col("month").isNotNull())
    with_platform = attach_brand_platform(facts, brand_lookup).filter(
        F.upper(F.col("platform_code")) == LARGE_MOLECULE_CODE
    )
    master = checked_broadcast(sites.select(F.col("site_code").alias("site"), F.col("display_name").alias("category")))
    return with_platform.join(master, on="site", how="inner").select(
        "batch_id", "month", "category", "status"
    )


def batch_performance(batches: DataFrame, brand_lookup: DataFrame, sites: DataFrame, periods: DataFrame) -> DataFrame:
    """Share of batches with status exactly ``Attained`` among non-NULL
    statuses, per site display name, YTD and MTD; half-even to one decimal.
    The reporting-month range is a literal filter on the bare column, so the
    Parquet reader skips row groups outside the periods' years."""
    bounds = period_range(periods)
    if bounds is not None:
        lo, hi = (int(d.strftime("%Y%m")) for d in bounds)
        batches = batches.filter(F.col("reporting_month").between(lo, hi))
    rows = _year_filter(batch_rows(batches, brand_lookup, sites), "month", periods).dropDuplicates(["batch_id"])
    monthly = rows.groupBy("month", "category").agg(
        F.count_if(F.col("status") == ATTAINED).alias("h"), F.count("status").alias("n"))
    counts = attach_periods(monthly, "month", periods).groupBy("period", "category").agg(
        F.sum("h").alias("h_ytd"),
        F.sum("n").alias("n_ytd"),
        F.sum(F.when(F.col("is_mtd"), F.col("h")).otherwise(0)).alias("h_mtd"),
        F.sum(F.when(F.col("is_mtd"), F.col("n")).otherwise(0)).alias("n_mtd"),
    )
    out = horizon_rows(counts, ["period", "category"],
                    pct_half_even(F.col("h_ytd"), F.col("n_ytd")), pct_half_even(F.col("h_mtd"), F.col("n_mtd")))
    return out.withColumn("raw", percent_text(F.col("value")))


# ---------------------------------------------------------------- issues

def issue_rows(issues: DataFrame, brand_lookup: DataFrame) -> DataFrame:
    """Level-2 quality issue records of large- or small-molecule brands with
    a readable month."""
    facts = issues.select(
        "issue_id", "brand", "exception_level", month_from_label(F.col("month_label")).alias("month")
    ).filter(F.col("month").isNotNull() & (upper_trim(F.col("exception_level")) == ISSUE_LEVEL))
    return attach_brand_platform(facts, brand_lookup).filter(F.col("platform").isin(*ISSUE_PLATFORMS))


def issue_count(issues: DataFrame, brand_lookup: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct issue ids per period, YTD and MTD; a NULL id counts as one
    more value. YTD is distinct over the months together.

    Grouping by (period, issue_id) makes NULL one group of its own, and the
    per-issue rows (one per issue and period) are then counted.
    """
    monthly = _year_filter(issue_rows(issues, brand_lookup), "month", periods).select("issue_id", "month").distinct()
    facts = attach_periods(monthly, "month", periods)
    per_issue = facts.groupBy("period", "issue_id").agg(F.bool_or("is_mtd").alias("in_month"))
    counts = per_issue.groupBy("period").agg(
        F.count(F.lit(1)).alias("ytd"), F.count_if("in_month").alias("mtd")
    )
    full = periods.select("period").join(counts, on="period", how="left").fillna(0, ["ytd", "mtd"])
    out = horizon_rows(full.withColumn("category", F.lit(COMBINED_CATEGORY)), ["period", "category"],
                    F.col("ytd"), F.col("mtd"))
    return out.withColumn("raw", F.col("value").cast("string"))


def issue_count_history(issues: DataFrame, brand_lookup: DataFrame) -> DataFrame:
    """Distinct issue ids per month over all months (NULL counts as one)."""
    rows = issue_rows(issues, brand_lookup).select(yyyymm(F.col("month")).alias("month"), "issue_id")
    return rows.distinct().groupBy("month").agg(F.count(F.lit(1)).alias("issues"))


def approx_issue_count(issues: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct issue ids per brand and month from mergeable HLL
    sketches (about 0.8% relative error at lg_k 14; small groups stay in the
    sketch's exact list mode). Partial sketches merge map-side, so a hot
    brand never concentrates raw ids in one task."""
    rows = issues.select(
        upper_trim(F.col("brand")).alias("brand"),
        yyyymm(month_from_label(F.col("month_label"))).alias("fiscal_month"),
        "issue_id",
    ).filter(F.col("fiscal_month").isNotNull() & F.col("issue_id").isNotNull())
    return rows.groupBy("brand", "fiscal_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("issue_id", lg_k)).alias("issues")
    )


# ---------------------------------------------------------------- stock-outs

def qualifying_stockouts(snapshots: DataFrame) -> Column:
    """Original supply-driven transport stock-outs reported with Y or N/A."""
    return (
        (F.col("original_record") == 1)
        & F.upper(F.col("reporting_indicator")).isin("Y", "N/A")
        & F.upper(F.col("reason")).contains("TRANSPORT")
        & (F.upper(F.col("driven_by")) == "SUPPLY DRIVEN")
    )


def _stockout_counts(df: DataFrame, keys: list[str], in_month: Column, in_year: Column,
                     categories: list[str]) -> DataFrame:
    """Per key and category, the month and year counts in one aggregation;
    ``WW`` counts every region, NULL and unlisted ones included."""
    region = F.upper(F.col("region"))
    aggs = []
    for i, c in enumerate(categories):
        in_cat = F.lit(True) if c == "WW" else (region == F.lit(c))
        aggs += [F.count_if(in_cat & in_month).alias(f"m{i}"), F.count_if(in_cat & in_year).alias(f"y{i}")]
    counts = df.groupBy(*keys).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(f"m{i}").alias("month"), F.col(f"y{i}").alias("year"))
        for i, c in enumerate(categories)
    ])
    return counts.select(*keys, F.inline(rows))


def stockout_count(snapshots: DataFrame, periods: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Qualifying stock-outs in each period's snapshot per region category
    and WW: MTD has the period's fiscal month, YTD the period's fiscal year
    (any month). Categories without rows read 0. The snapshot months (one
    per period) are a literal ``IN`` filter that reaches the Parquet reader."""
    categories = categories or STOCKOUT_CATEGORIES
    months = [r["m"] for r in periods.select(F.date_format("period_start", "yyyy-MM").alias("m")).distinct().collect()]
    snapshots = snapshots.filter(F.col("snapshot_month").isin(*months))
    p = bounded_broadcast(periods.select(  # months
        "period", F.date_format("period_start", "yyyy-MM").alias("snapshot_month"),
        F.col("period_year").cast("string").alias("year_text"),
    ))
    facts = snapshots.join(p, on="snapshot_month", how="inner").filter(qualifying_stockouts(snapshots))
    counts = _stockout_counts(
        facts, ["period"], F.col("fiscal_month") == F.col("period"), F.col("fiscal_year") == F.col("year_text"),
        categories,
    )
    grid = periods.select("period", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
    full = grid.join(counts, on=["period", "category"], how="left").fillna(0, ["month", "year"])
    return horizon_rows(full, ["period", "category"], F.col("year"), F.col("month"))


def stockout_count_history(snapshots: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Stock-out counts per region category and WW for every snapshot month
    in the table, zero-filled: the qualifying test sits inside the counts, so
    every snapshot month gets its rows without any join."""
    categories = categories or STOCKOUT_CATEGORIES
    q = qualifying_stockouts(snapshots)
    in_month = q & (F.col("fiscal_month") == F.regexp_replace("snapshot_month", "-", ""))
    in_year = q & (F.col("fiscal_year") == F.substring("snapshot_month", 1, 4))
    return _stockout_counts(snapshots, ["snapshot_month"], in_month, in_year, categories)


# ---------------------------------------------------------------- supplier OTIF

def delivery_count(text: Column) -> Column:
    """A count delivered as text; unreadable text is NULL."""
    return text.try_cast("decimal(38,6)")


def delivery_rows(deliveries: DataFrame) -> DataFrame:
    """Goods receipts with a readable receipt month; counts read as numbers,
    unreadable text as NULL."""
    return deliveries.select(
        month_from_name_and_year(F.col("receipt_month"), F.col("receipt_year")).alias("month"),
        delivery_count(F.col("otif")).alias("otif"),
        delivery_count(F.col("total_deliveries")).alias("total"),
    ).filter(F.col("month").isNotNull())


def supplier_otif(deliveries: DataFrame, periods: DataFrame) -> DataFrame:
    """100 x OTIF deliveries / all deliveries per period, YTD and MTD,
    half-up to one decimal; NULL when there is no denominator."""
    monthly = _year_filter(delivery_rows(deliveries), "month", periods).groupBy("month").agg(
        F.sum("otif").alias("otif"), F.sum("total").alias("total"))
    sums = attach_periods(monthly, "month", periods).groupBy("period").agg(
        F.sum("otif").alias("o_ytd"), F.sum("total").alias("t_ytd"),
        F.sum(F.when(F.col("is_mtd"), F.col("otif"))).alias("o_mtd"),
        F.sum(F.when(F.col("is_mtd"), F.col("total"))).alias("t_mtd"),
    )
    full = periods.select("period").join(sums, on="period", how="left")
    return horizon_rows(full.withColumn("category", F.lit(COMBINED_CATEGORY)), ["period", "category"],
                     ratio_half_up(F.col("o_ytd"), F.col("t_ytd")), ratio_half_up(F.col("o_mtd"), F.col("t_mtd")))


def supplier_otif_monthly(deliveries: DataFrame) -> DataFrame:
    """Supplier OTIF per receipt month; months without a denominator omitted."""
    sums = delivery_rows(deliveries).groupBy(yyyymm(F.col("month")).alias("month")).agg(
        F.sum("otif").alias("o"), F.sum("total").alias("t")
    )
    return sums.select("month", ratio_half_up(F.col("o"), F.col("t")).alias("value")).filter(
        F.col("value").isNotNull()
    )
