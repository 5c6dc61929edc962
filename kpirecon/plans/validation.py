"""Reconciling recomputed KPIs with the scorecard, for any set of periods.

A *check* is a (kpi, period, tolerance) row, normally an enabled KPI spec.
For all checks at once: each needed KPI is recomputed for the periods that
need it, rendered as score text, aligned with the scorecard's captured rows
over the union of keys and judged with the check's tolerance. Category drift
and verdicts are derived from the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpirecon.functions.months import with_period_columns
from kpirecon.operators.compare import align, category_drift, compare_with_tolerance
from kpirecon.plans.kpis import FLAT_KPIS, SAFETY_KPIS, KpiDefinition, KpiInputs, safety_values
from kpirecon.plans.scorecard import SCORECARD
from kpirecon.session import bounded_broadcast, reliable_checkpoint

KEY = ["kpi", "period", "scope", "category", "horizon"]
COMPARISON_COLUMNS = KEY + ["reported_raw", "source_raw", "delta", "status"]
DEFAULT_TOLERANCE = 0.5

NO_DATA = "No Data"


def enabled_checks(specs: DataFrame, periods: list[str] | None = None, flat_only: bool = False) -> DataFrame:
    """Enabled specs (``enabled`` reads true in any case) as checks."""
    df = specs.filter(F.lower(F.col("enabled")) == "true")
    if periods is not None:
        df = df.filter(F.col("period").isin(*periods))
    if flat_only:
        df = df.filter(F.col("nested_by").isNull())
    return df.select("kpi", "period", "tolerance", "expected")


def forced_checks(spark: SparkSession, specs: DataFrame, kpis: list[str], periods: list[str]) -> DataFrame:
    """Checks for ``kpis`` and ``periods`` whether or not a spec enables them;
    the spec's tolerance, or 0.5 without a spec."""
    grid = spark.createDataFrame([(k, p) for k in kpis for p in periods], "kpi string, period string")
    spec = specs.select("kpi", "period", "tolerance", "expected")
    return grid.join(spec, on=["kpi", "period"], how="left").withColumn(
        "tolerance", F.coalesce("tolerance", F.lit(DEFAULT_TOLERANCE))
    )


def unspecified_checks(specs: DataFrame, kpis: list[str], periods: list[str]) -> DataFrame:
    """Checks for those of ``kpis`` and ``periods`` that have no spec at all."""
    grid = forced_checks(specs.sparkSession, specs, kpis, periods)
    return grid.join(specs.select("kpi", "period"), ["kpi", "period"], "left_anti")


def reported_scores(scores: DataFrame, checks: DataFrame) -> DataFrame:
    """The scorecard's captured rows for the checked KPIs and periods."""
    keys = bounded_broadcast(checks.select("kpi", "period").distinct())  # KPIs x months
    return scores.filter(F.col("source") == SCORECARD).join(keys, on=["kpi", "period"], how="left_semi")


def source_scores(inputs: KpiInputs, checks: DataFrame, reported: DataFrame, needed: list[str]) -> DataFrame:
    """Recomputed score rows (kpi, period, scope, category, horizon, raw)
    for those of ``needed`` that have a recomputation, each over the periods its
    checks ask for.

    Safety values belong to a category, not a tier: each (period, label) is
    summed once for all three safety KPIs and then given to every reported
    scope holding that category.

    Each flat KPI, and the safety KPIs together, are computed and stored on their
    own: a task reports the metrics of its whole plan to the driver, so with one
    plan for all KPIs each task would report those of every KPI.
    """
    parts = []
    for kpi in needed:
        if kpi in FLAT_KPIS:
            values = FLAT_KPIS[kpi](inputs, _periods_of(checks, kpi))
            parts.append(values.select(F.lit(kpi).alias("kpi"), "period", F.lit("").alias("scope"), "category", "horizon", "raw"))
    wanted_safety = [k for k in SAFETY_KPIS if k in needed]
    if wanted_safety:
        holders = reported.filter(F.col("kpi").isin(*wanted_safety)).select("kpi", "period", "scope", "category").distinct()
        label_periods = with_period_columns(holders.select("period", F.col("category").alias("label")).distinct())
        scoped = [holders.filter(F.col("kpi") == kpi).join(values, on=["period", "category"], how="inner").select(*KEY, "raw")
                  for kpi, values in safety_values(inputs, label_periods, wanted_safety).items()]
        parts.append(reduce(DataFrame.unionByName, scoped))
    with ThreadPoolExecutor(max_workers=len(FLAT_KPIS) + 1) as pool:
        parts = list(pool.map(reliable_checkpoint, parts))
    return reduce(DataFrame.unionByName, parts, _no_scores(reported.sparkSession))


def _periods_of(checks: DataFrame, kpi: str) -> DataFrame:
    return with_period_columns(checks.filter(F.col("kpi") == kpi).select("period").distinct())


def _no_scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in [*KEY, "raw"]))


def both_sides(inputs: KpiInputs, checks: DataFrame, scores: DataFrame,
               definitions: Sequence[KpiDefinition] = ()) -> tuple[DataFrame, DataFrame]:
    """What is reported and what is recomputed for ``checks``. A KPI in
    ``definitions`` gets both sides from there. The recomputed rows are stored,
    so that no later use reads the facts again."""
    needed = needed_kpis(checks)
    defined = [d for d in definitions if d.name in needed]
    names = [d.name for d in defined]
    built_in = checks.filter(~F.col("kpi").isin(*names)) if names else checks
    reported = reported_scores(scores, built_in).select(*KEY, "raw")
    source = source_scores(inputs, built_in, reported, [k for k in needed if k not in names])
    for d in defined:
        periods = _periods_of(checks, d.name)
        own, other = (side(inputs, scores, periods).withColumn("kpi", F.lit(d.name)).select(*KEY, "raw") for side in (d.reported, d.source))
        reported, source = reported.unionByName(own), source.unionByName(reliable_checkpoint(other))
    return reported, source


def needed_kpis(checks: DataFrame) -> list[str]:
    """Names of the checked KPIs (a handful), to plan only the needed
    recomputations."""
    return sorted(r["kpi"] for r in checks.select("kpi").distinct().collect())


def reconcile(checks: DataFrame, reported: DataFrame, source: DataFrame, defined: Sequence[str] = ()) -> DataFrame:
    """Comparison rows for ``checks``: both sides aligned over the union of
    their keys and judged with each check's tolerance. A built-in safety KPI that
    reports no data is not held against a recomputed value."""
    aligned = align(reported, source, KEY)
    no_data = F.col("kpi").isin([k for k in SAFETY_KPIS if k not in defined]) & (F.col("reported_raw") == NO_DATA)
    aligned = aligned.withColumn("source_raw", F.when(no_data, F.lit(NO_DATA)).otherwise(F.col("source_raw"))).withColumn(
        "has_source", F.col("has_source") | no_data
    )
    tol = bounded_broadcast(checks.select("kpi", "period", "tolerance").distinct())  # KPIs x months
    judged = compare_with_tolerance(aligned.join(tol, on=["kpi", "period"], how="inner"), F.col("tolerance"))
    return judged.select(*COMPARISON_COLUMNS)


def drift(checks: DataFrame, reported: DataFrame, source: DataFrame) -> DataFrame:
    """Missing and new categories per flat check: expected categories seen
    on neither side, and seen categories not expected."""
    keys = ["kpi", "period"]
    flat = checks.select("kpi", "period", "expected")
    expected = flat.select(*keys, F.explode("expected").alias("category"))
    seen = reported.select(*keys, "category").unionByName(source.select(*keys, "category"))
    seen = seen.join(bounded_broadcast(flat.select(*keys)), on=keys, how="left_semi")  # KPIs x months
    return category_drift(expected, seen, keys).select("kpi", "period", "category", "drift")


REPORT_SCHEMA = T.StructType([
    T.StructField("record_type", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("horizon", T.StringType()),
    T.StructField("reported_raw", T.StringType()),
    T.StructField("source_raw", T.StringType()),
    T.StructField("delta", T.DecimalType(18, 6)),
    T.StructField("status", T.StringType()),
    T.StructField("kpi", T.StringType()),
    T.StructField("period", T.StringType()),
])

REPORT_COLUMNS = ["kpi", "period", "record_type", "scope", "category", "horizon",
                  "reported_raw", "source_raw", "delta", "status"]


def report_rows(comparison: DataFrame, drift_rows: DataFrame) -> DataFrame:
    """Comparison rows and drift rows in one table shape."""
    comp = comparison.withColumn("record_type", F.lit("comparison"))
    d = drift_rows.select(
        "kpi", "period", F.col("drift").alias("record_type"), F.lit(None).cast("string").alias("scope"),
        "category", F.lit(None).cast("string").alias("horizon"),
        F.lit(None).cast("string").alias("reported_raw"), F.lit(None).cast("string").alias("source_raw"),
        F.lit(None).cast("decimal(18,6)").alias("delta"), F.lit(None).cast("string").alias("status"),
    )
    return comp.select(*REPORT_COLUMNS).unionByName(d.select(*REPORT_COLUMNS))
