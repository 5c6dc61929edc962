"""Safety KPIs per scorecard category: severe incidents, share of precursors
with the highest control, and the controlled-to-reported ratio.

A category label scopes sites by substring (``operators.scoping``); each
label is computed once and its value is shared by every tier that reports it.
Facts are summed per site, property and date first; these sums are routed to
(label, period) pairs and added up in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpirecon.functions.months import period_range
from kpirecon.functions.numbers import safe_percentage, safe_quotient
from kpirecon.operators.scoping import scope_facts, scope_lists
from kpirecon.session import bounded_broadcast

MEASURES = ["incidents", "incidents_ytd", "controlled", "reported", "controlled_ytd", "reported_ytd"]

# Last day of the period's month a safety query covers ("day 2" variant).
CUTOFF_DAY = 2


def _in_range(variant: str) -> tuple[Column, Column]:
    d, start = F.col("reporting_date"), F.col("period_start")
    if variant == "sql":
        end = F.date_add(start, CUTOFF_DAY - 1)
    elif variant == "rowwise":
        end = F.last_day(start)
    else:
        raise ValueError("variant must be 'sql' or 'rowwise'")
    ytd = d <= end
    mtd = (d >= start) & (d <= end)
    return ytd, mtd


def safety_sums(facts: DataFrame, sites: DataFrame, label_periods: DataFrame, variant: str = "sql") -> DataFrame:
    """Per (period, label) the month sums (incidents, controlled, reported)
    over the period's month range and the YTD sums (incidents_ytd,
    controlled_ytd, reported_ytd) from January 1 through the range end.

    ``sql``: the range ends on day 2 of the period's month and a sum of no
    non-NULL value is NULL. ``rowwise``: the range is the whole month, NULL
    measures count as 0 and an empty sum reads 0. Every requested
    (period, label) gets a row.
    """
    label_sites, label_props = scope_lists(label_periods.select("label").distinct(), sites)
    lp = bounded_broadcast(label_periods.select(  # labels x months
        F.col("label").alias("_label"), "period", "period_start", "period_year"))
    bounds = period_range(label_periods.select("period_start").distinct())
    if bounds is not None:
        # Literal date bounds reach the Parquet reader as pushed filters.
        lo, hi = bounds
        last = hi.replace(year=hi.year + 1, month=1) if hi.month == 12 else hi.replace(month=hi.month + 1)
        facts = facts.filter((F.col("reporting_date") >= F.lit(lo)) & (F.col("reporting_date") < F.lit(last)))
    # A fact counts toward every label of its site, so facts are summed before they meet the labels.
    daily = facts.groupBy("site_id", "property_code", "reporting_date").agg(
        *[F.sum(F.col(m).cast("long")).alias(m) for m in MEASURES])
    scoped = scope_facts(daily, label_sites, label_props)
    routed = scoped.join(
        lp, (F.col("label") == F.col("_label")) & (F.year("reporting_date") == F.col("period_year")), "inner"
    ).drop("_label")
    ytd, mtd = _in_range(variant)

    def measure(name: str, where: Column) -> Column:
        v = F.col(name)
        if variant == "rowwise":
            v = F.coalesce(v, F.lit(0))
        return F.sum(F.when(where, v)).alias(name)

    sums = routed.filter(ytd).groupBy("period", "label").agg(
        measure("incidents", mtd), measure("controlled", mtd), measure("reported", mtd),
        measure("incidents_ytd", ytd), measure("controlled_ytd", ytd), measure("reported_ytd", ytd),
    )
    full = label_periods.select("period", "label").join(sums, on=["period", "label"], how="left")
    if variant == "rowwise":
        full = full.fillna(0, [m for m in MEASURES])
    return full


def _two_horizons(df: DataFrame, ytd: Column, mtd: Column) -> DataFrame:
    rows = F.array(
        F.struct(F.lit("YTD").alias("horizon"), ytd.alias("value")),
        F.struct(F.lit("MTD").alias("horizon"), mtd.alias("value")),
    )
    return df.select("period", F.col("label").alias("category"), F.inline(rows))


def incidents(sums: DataFrame) -> DataFrame:
    """Severe incidents: MTD sums the month column, YTD the YTD column."""
    return _two_horizons(sums, F.col("incidents_ytd"), F.col("incidents"))


def controls_pct(sums: DataFrame) -> DataFrame:
    """100 x controlled / reported (0/0 = 100, n/0 = 0), unrounded. MTD is
    NULL when a month sum is NULL; YTD when any of the four sums is."""
    c, r, cy, ry = (F.col(x) for x in ("controlled", "reported", "controlled_ytd", "reported_ytd"))
    mtd = safe_percentage(c, r)
    ytd = F.when(c.isNull() | r.isNull(), F.lit(None).cast("double")).otherwise(safe_percentage(cy, ry))
    return _two_horizons(sums, ytd, mtd)


def reporting_ratio(sums: DataFrame) -> DataFrame:
    """controlled / reported (0 when reported is 0), with the same NULL
    rules as ``controls_pct``."""
    c, r, cy, ry = (F.col(x) for x in ("controlled", "reported", "controlled_ytd", "reported_ytd"))
    mtd = safe_quotient(c, r)
    ytd = F.when(c.isNull() | r.isNull(), F.lit(None).cast("double")).otherwise(safe_quotient(cy, ry))
    return _two_horizons(sums, ytd, mtd)


def site_ratios(facts: DataFrame) -> DataFrame:
    """Per site: controlled and reported sums with their quotient and
    percentage under the zero-denominator rules."""
    sums = facts.groupBy("site_id").agg(
        F.sum(F.col("controlled").cast("long")).alias("n"), F.sum(F.col("reported").cast("long")).alias("d")
    )
    return sums.select(
        "site_id", "n", "d",
        safe_quotient(F.col("n"), F.col("d")).alias("quotient"),
        safe_percentage(F.col("n"), F.col("d")).alias("percentage"),
    )
