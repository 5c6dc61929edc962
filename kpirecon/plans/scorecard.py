"""Scorecard-side plans: parsed score texts, the OTIF report matrix and
source-against-source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpirecon.functions.months import yyyy_mon
from kpirecon.functions.scores import parsed_score
from kpirecon.operators.compare import align, compare_strict, compare_with_tolerance

OTIF_KPI = "otif_delivery"
SCORECARD = "scorecard"
DASHBOARD = "otif_dashboard"
PAIR_KEY = ["kpi", "period", "scope", "category", "horizon"]
MATRIX_COLUMNS = ["DATE", "SCOPE", "CATEGORY", "YTD_SCORECARD", "YTD_OTIF_DASHBOARD",
                  "MTD_SCORECARD", "MTD_OTIF_DASHBOARD"]


def parse_score_table(scores: DataFrame) -> DataFrame:
    """One row per distinct raw text (NULL included) with its kind,
    sentinel, numeric value and whether it carries a '.'."""
    return scores.select("raw").distinct().select("raw", F.inline(F.array(parsed_score(F.col("raw")))))


def otif_pairs(scores: DataFrame) -> DataFrame:
    """Scorecard OTIF scores beside the dashboard's, over the union of keys.
    A source has one score a key, so one aggregation lays both side by side."""
    def text(source: str):
        return F.max(F.when(F.col("source") == source, F.col("raw")))

    def present(source: str):
        return F.max(F.col("source") == source)

    return scores.filter((F.col("kpi") == OTIF_KPI) & F.col("source").isin(SCORECARD, DASHBOARD)).groupBy(*PAIR_KEY).agg(
        text(SCORECARD).alias("reported_raw"), text(DASHBOARD).alias("source_raw"),
        present(SCORECARD).alias("has_reported"), present(DASHBOARD).alias("has_source"),
    )


def compare_otif(scores: DataFrame, tolerance: float = 0.5) -> DataFrame:
    return compare_with_tolerance(otif_pairs(scores), tolerance).select(
        *PAIR_KEY, "reported_raw", "source_raw", "delta", "status"
    )


def compare_otif_strict(scores: DataFrame) -> DataFrame:
    return compare_strict(otif_pairs(scores)).select(*PAIR_KEY, "reported_raw", "source_raw", "status")


def score_matrix(scores: DataFrame) -> DataFrame:
    """One row per period, scope and category of OTIF scores with each
    source's YTD and month text side by side (an explicit pivot: one
    conditional aggregate per source and horizon). Keeps ``period`` for
    joins; headers are upper case."""
    otif = scores.filter(F.col("kpi") == OTIF_KPI)

    def cell(horizon: str, source: str):
        return F.max(F.when((F.col("horizon") == horizon) & (F.col("source") == source), F.col("raw")))

    return otif.groupBy("period", "scope", "category").agg(
        cell("YTD", SCORECARD).alias("YTD_SCORECARD"),
        cell("YTD", DASHBOARD).alias("YTD_OTIF_DASHBOARD"),
        cell("MTD", SCORECARD).alias("MTD_SCORECARD"),
        cell("MTD", DASHBOARD).alias("MTD_OTIF_DASHBOARD"),
    ).select(
        "period",
        yyyy_mon(F.col("period")).alias("DATE"),
        F.col("scope").alias("SCOPE"),
        F.col("category").alias("CATEGORY"),
        "YTD_SCORECARD", "YTD_OTIF_DASHBOARD", "MTD_SCORECARD", "MTD_OTIF_DASHBOARD",
    )


def otif_reconciliation(scores: DataFrame, period: str, tolerance: float = 0.5) -> DataFrame:
    """The period's OTIF matrix with the judged status of each horizon."""
    matrix = score_matrix(scores).filter(F.col("period") == period)
    judged = compare_otif(scores, tolerance).filter(F.col("period") == period)
    status = judged.groupBy("scope", "category").agg(
        F.max(F.when(F.col("horizon") == "YTD", F.col("status"))).alias("YTD_STATUS"),
        F.max(F.when(F.col("horizon") == "MTD", F.col("status"))).alias("MTD_STATUS"),
    ).withColumnRenamed("scope", "SCOPE").withColumnRenamed("category", "CATEGORY")
    return matrix.join(status, on=["SCOPE", "CATEGORY"], how="left").select(
        *MATRIX_COLUMNS, "YTD_STATUS", "MTD_STATUS"
    )


def reconcile_sources(scores: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """The scorecard against every other captured source: for each source
    and each KPI and period it has rows for, both sides are aligned on scope,
    category and horizon over the union of keys and judged."""
    keys = ["source", "kpi", "period", "scope", "category", "horizon"]
    others = scores.filter(F.col("source") != SCORECARD)
    covered = others.select("source", "kpi", "period").distinct()
    baseline = scores.filter(F.col("source") == SCORECARD).drop("source").join(
        covered, on=["kpi", "period"], how="inner"
    )
    judged = compare_with_tolerance(align(baseline, others, keys), tolerance)
    return judged.select(*keys, "reported_raw", "source_raw", "delta", "status")
