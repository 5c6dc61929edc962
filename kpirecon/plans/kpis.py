"""The scorecard's KPIs by name, each a function of the source extracts and a
set of periods, and KPIs that a caller defines.

A KPI's values come as rows of ``period``, ``category``, ``horizon``, ``value``
(a number, NULL where the KPI does not apply) and ``raw`` (the value as a
scorecard shows it). A new KPI needs no change here: ``KpiDefinition`` names it
and yields both of its sides.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.functions.months import with_period_columns
from kpirecon.functions.numbers import pct_half_up, plain_number_text
from kpirecon.plans import launches, safety, supply
from kpirecon.plans.scorecard import DASHBOARD, OTIF_KPI, SCORECARD
from kpirecon.session import bounded_broadcast
from kpirecon.sources.tables import Extracts

NOT_APPLICABLE = "N/A"
VALUE_COLUMNS = ["kpi", "period", "category", "horizon", "value"]


class KpiInputs:
    """The source extracts a reconciliation reads, opened on first use so a
    run touches only the tables its checks need."""

    TABLES = {
        "captures": "scorecard_captures", "specs": "kpi_specs", "schedule": "schedule_facts",
        "batches": "batch_results", "issues": "quality_issues", "stockouts": "stockout_snapshots",
        "deliveries": "supplier_deliveries", "safety": "safety_facts", "sites": "sites",
        "brand_lookup": "brand_lookup", "launches": "launches",
    }

    def __init__(self, extracts: Extracts):
        self._extracts = extracts
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        tables = type(self).TABLES
        if name not in tables:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._extracts(tables[name])
        return self._frames[name]

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> "KpiInputs":
        return cls(Extracts(spark, base_dir))


def _number(value: Column) -> Column:
    return F.coalesce(plain_number_text(value), F.lit(NOT_APPLICABLE))


def _count(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(NOT_APPLICABLE))


def _values(df: DataFrame, raw: Column) -> DataFrame:
    return df.select("period", "category", "horizon", F.col("value").cast("double").alias("value"), raw.alias("raw"))


def on_time_launch(inputs: KpiInputs, periods: DataFrame, metric: str = "OTL-DC") -> DataFrame:
    """The worldwide on-time launch rate of the year through each period and of
    its month. A horizon without launches has no row."""
    rows = launches.live_launches(inputs.launches).filter(F.col("original_record") == 1).select(
        F.inline(launches.launch_metrics())).filter(F.col("counted") & (F.col("metric") == metric) & F.col("plan_month").isNotNull())
    monthly = rows.groupBy("plan_month").agg(F.sum("hits").alias("h"), F.count(F.lit(1)).alias("n"))
    in_month = F.col("is_mtd")
    sums = supply.attach_periods(monthly, "plan_month", periods).groupBy("period").agg(
        F.sum("h").alias("h_ytd"), F.sum("n").alias("n_ytd"),
        F.sum(F.when(in_month, F.col("h"))).alias("h_mtd"), F.sum(F.when(in_month, F.col("n"))).alias("n_mtd"))
    rates = supply.horizon_rows(sums.withColumn("category", F.lit(supply.COMBINED_CATEGORY)), ["period", "category"],
                                pct_half_up(F.col("h_ytd"), F.col("n_ytd")), pct_half_up(F.col("h_mtd"), F.col("n_mtd")))
    return _values(rates.filter(F.col("value").isNotNull()), F.col("value").cast("string"))


# KPIs that are recomputed for the all-KPI reconciliation, by scorecard name.
FLAT_KPIS: dict[str, Callable[[KpiInputs, DataFrame], DataFrame]] = {
    "schedule_attainment": lambda x, periods: _values(
        supply.schedule_attainment(x.schedule, x.sites, periods), F.col("raw")),
    "batch_performance": lambda x, periods: _values(
        supply.batch_performance(x.batches, x.brand_lookup, x.sites, periods), F.col("raw")),
    "issue_count": lambda x, periods: _values(
        supply.issue_count(x.issues, x.brand_lookup, periods), F.col("raw")),
    "supplier_reliability": lambda x, periods: _values(
        supply.supplier_otif(x.deliveries, periods), _number(F.col("value"))),
    "stockouts": lambda x, periods: _values(
        supply.stockout_count(x.stockouts, periods), _count(F.col("value"))),
}

_SAFETY = {
    "sif_incidents": (safety.incidents, _count),
    "sif_controls": (safety.controls_pct, _number),
    "sif_reporting": (safety.reporting_ratio, _number),
}
SAFETY_KPIS = list(_SAFETY)


def safety_values(inputs: KpiInputs, label_periods: DataFrame, kpis: list[str]) -> dict[str, DataFrame]:
    """Values of the safety KPIs ``kpis`` for each (period, label); the facts
    are summed once for all of them."""
    sums = safety.safety_sums(inputs.safety, inputs.sites, label_periods, "sql")
    return {kpi: _values(_SAFETY[kpi][0](sums), _SAFETY[kpi][1](F.col("value"))) for kpi in kpis}


def scorecard_values(inputs: KpiInputs, periods: DataFrame) -> DataFrame:
    """Every KPI, category and horizon of ``periods`` (a periods frame), worked
    out from the facts. Safety categories are ``WW`` and all site clusters."""
    named = {kpi: values(inputs, periods) for kpi, values in (FLAT_KPIS | {"on_time_launch": on_time_launch}).items()}
    clusters = inputs.sites.select(F.explode(F.array(F.lit("WW"), "site_cluster")).alias("label")).filter("label IS NOT NULL").distinct()
    months = [F.lit(r["period"]) for r in periods.select("period").collect()]
    labels = with_period_columns(clusters.select("label", F.explode(F.array(*months)).alias("period")))
    named |= safety_values(inputs, labels, SAFETY_KPIS)
    return reduce(DataFrame.unionByName, (df.select(F.lit(kpi).alias("kpi"), *VALUE_COLUMNS[1:]) for kpi, df in named.items()))


# One side of a KPI: score rows of ``period``, ``scope``, ``category``, ``horizon``
# and ``raw``, from the source extracts, the captured scores and a periods frame.
Side = Callable[[KpiInputs, DataFrame, DataFrame], DataFrame]


class KpiDefinition(NamedTuple):
    """A KPI to reconcile: what is reported, and what it is held against."""

    name: str
    reported: Side
    source: Side


def captured(kpi: str, source: str = SCORECARD) -> Side:
    """The side that a captured scorecard or dashboard shows."""
    def rows(inputs: KpiInputs, scores: DataFrame, periods: DataFrame) -> DataFrame:
        wanted = scores.filter((F.col("kpi") == kpi) & (F.col("source") == source))
        return wanted.join(bounded_broadcast(periods.select("period")), "period", "left_semi")  # months

    return rows


def recomputed(values: Callable[[KpiInputs, DataFrame], DataFrame]) -> Side:
    """The side that a KPI function works out from the facts."""
    return lambda inputs, scores, periods: values(inputs, periods).withColumn("scope", F.lit(""))


DEFINED_KPIS = [
    KpiDefinition("on_time_launch", captured("on_time_launch"), recomputed(on_time_launch)),
    KpiDefinition(OTIF_KPI, captured(OTIF_KPI), captured(OTIF_KPI, DASHBOARD)),
]
