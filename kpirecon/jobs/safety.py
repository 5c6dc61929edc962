"""Jobs computing safety KPIs and site scoping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.functions.months import check_period, with_period_columns
from kpirecon.operators import captures as C
from kpirecon.operators import scoping
from kpirecon.plans import safety
from kpirecon.plans.stored_queries import safety_incidents_bound
from kpirecon.sources.tables import Extracts

DEFAULT_REGIONS = ["NA", "EMEA", "APAC", "LATAM"]


def _payload_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = C.latest_captures(Extracts(spark, base_dir)("scorecard_captures"))
    return C.flatten_payloads(latest)


def default_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """``WW`` plus every category of the captured safety payloads. The category
    that stands for a scorecard without data names no sites and is left out."""
    cats = _payload_categories(spark, base_dir).select(F.col("category").alias("label"))
    ww = spark.range(1).select(F.lit(scoping.WORLDWIDE).alias("label"))
    return cats.filter(F.col("label") != C.NOT_AVAILABLE).unionByName(ww).distinct()


def _labels(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(x,) for x in names], "label string")


def scope_sites(spark: SparkSession, base_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Site ids and property codes in scope of each category label."""
    lab = _labels(spark, labels) if labels else default_labels(spark, base_dir)
    return scoping.scope_sites(lab, Extracts(spark, base_dir)("sites"))


def scope_site_ids(spark: SparkSession, base_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Site ids each label covers, unconfirmed ones kept, and whether finding
    them takes ignoring case. By default the regions are looked up, too."""
    lab = _labels(spark, labels) if labels else default_labels(spark, base_dir).unionByName(_labels(spark, DEFAULT_REGIONS))
    return scoping.scope_site_ids(lab, Extracts(spark, base_dir)("sites"))


def scope_facts(spark: SparkSession, base_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Every (label, safety fact) pair in scope."""
    ex = Extracts(spark, base_dir)
    lab = _labels(spark, labels) if labels else default_labels(spark, base_dir)
    label_sites, label_props = scoping.scope_lists(lab, ex("sites"))
    facts = ex("safety_facts", "safety_row_id", "site_id", "property_code")
    return scoping.scope_facts(facts, label_sites, label_props).select("label", "safety_row_id")


def sites_by_level(spark: SparkSession, base_dir: str, level: str = "region", labels: list[str] | None = None) -> DataFrame:
    return scoping.sites_by_level(Extracts(spark, base_dir)("sites"), level, labels or DEFAULT_REGIONS)


def hierarchy_children(spark: SparkSession, base_dir: str, parent_level: str = "region",
                       start_level: str = "sub_region") -> DataFrame:
    return scoping.hierarchy_children(Extracts(spark, base_dir)("sites"), parent_level, start_level)


def _sums(spark: SparkSession, base_dir: str, kpi: str, period: str, categories: list[str] | None,
          variant: str) -> DataFrame:
    check_period(period)
    ex = Extracts(spark, base_dir)
    if categories:
        labels = spark.createDataFrame([(x,) for x in categories], "label string")
    else:
        labels = _payload_categories(spark, base_dir).filter(
            (F.col("period") == period) & (F.col("kpi") == kpi)
        ).select(F.col("category").alias("label")).distinct()
    label_periods = with_period_columns(labels.withColumn("period", F.lit(period)))
    return safety.safety_sums(ex("safety_facts"), ex("sites"), label_periods, variant)


def safety_incidents(spark: SparkSession, base_dir: str, period: str = "202410",
                     categories: list[str] | None = None) -> DataFrame:
    """Severe-incident counts per category, MTD and YTD; NULL reads N/A."""
    sums = _sums(spark, base_dir, "sif_incidents", period, categories, "sql")
    return safety.incidents(sums).select("category", "horizon", "value")


def safety_incidents_rowwise(spark: SparkSession, base_dir: str, period: str = "202410",
                             categories: list[str] | None = None) -> DataFrame:
    """Incident counts over whole-month ranges, NULL measures read 0."""
    sums = _sums(spark, base_dir, "sif_incidents", period, categories, "rowwise")
    return safety.incidents(sums).select("category", "horizon", "value")


def safety_controls_pct(spark: SparkSession, base_dir: str, period: str = "202410",
                        categories: list[str] | None = None) -> DataFrame:
    sums = _sums(spark, base_dir, "sif_controls", period, categories, "sql")
    return safety.controls_pct(sums).select("category", "horizon", "value")


def safety_reporting_ratio(spark: SparkSession, base_dir: str, period: str = "202410",
                           categories: list[str] | None = None) -> DataFrame:
    sums = _sums(spark, base_dir, "sif_reporting", period, categories, "sql")
    return safety.reporting_ratio(sums).select("category", "horizon", "value")


def safe_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Controlled-to-reported quotient and percentage per safety site."""
    return safety.site_ratios(Extracts(spark, base_dir)("safety_facts", "site_id", "controlled", "reported"))


def period_query(spark: SparkSession, base_dir: str, period: str = "202410", label: str = "WW") -> DataFrame:
    """Run the stored severe-incident query for each period the KPI specs
    hold a safety-incident check for (``period`` only, by default), with the
    period's dates bound as parameters and the label's sites and properties as
    relations."""
    check_period(period)
    ex = Extracts(spark, base_dir)
    periods = [
        r["period"] for r in ex("kpi_specs").filter(
            (F.col("kpi") == "sif_incidents") & (F.col("period") == period)
        ).select("period").distinct().collect()
    ]
    site_ids, properties = scoping.scope_lists(spark.createDataFrame([(label,)], "label string"), ex("sites"))
    facts = ex("safety_facts")
    parts = [
        safety_incidents_bound(spark, facts, p, site_ids, properties).select(
            F.lit(label).alias("label"), F.lit(p).alias("period"), "horizon", F.col("value").cast("long").alias("value")
        )
        for p in periods
    ]
    if not parts:
        return spark.createDataFrame([], "label string, period string, horizon string, value bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
