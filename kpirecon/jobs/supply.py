"""Jobs computing supply KPIs and their helper lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.functions.months import (
    month_from_label, month_from_name_and_year, period_labels, periods_frame, with_period_columns,
)
from kpirecon.operators import lookups
from kpirecon.operators.trailing import trailing_months
from kpirecon.plans import supply
from kpirecon.plans.issue_backlog import issue_backlog
from kpirecon.sources.tables import Extracts


def _one(spark: SparkSession, period: str) -> DataFrame:
    return periods_frame(spark, [period])


def schedule_attainment(spark: SparkSession, base_dir: str, period: str = "202410") -> DataFrame:
    """Mean schedule attainment per platform, YTD and MTD, as scorecard text."""
    ex = Extracts(spark, base_dir)
    out = supply.schedule_attainment(ex("schedule_facts"), ex("sites"), _one(spark, period))
    return out.select("category", "horizon", "value", "raw")


def schedule_attainment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = Extracts(spark, base_dir)
    return supply.schedule_attainment_history(ex("schedule_facts"), ex("sites"))


def batch_performance(spark: SparkSession, base_dir: str, period: str = "202410") -> DataFrame:
    """Share of batches attaining schedule per large-molecule site."""
    ex = Extracts(spark, base_dir)
    out = supply.batch_performance(ex("batch_results"), ex("brand_lookup"), ex("sites"), _one(spark, period))
    return out.select("category", "horizon", "value", "raw")


def issue_count(spark: SparkSession, base_dir: str, period: str = "202410") -> DataFrame:
    """Distinct level-2 issues of large- and small-molecule brands."""
    ex = Extracts(spark, base_dir)
    out = supply.issue_count(ex("quality_issues"), ex("brand_lookup"), _one(spark, period))
    return out.select("category", "horizon", "value", "raw")


def issue_count_history(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = Extracts(spark, base_dir)
    return supply.issue_count_history(ex("quality_issues"), ex("brand_lookup"))


def approx_issue_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return supply.approx_issue_count(Extracts(spark, base_dir)("quality_issues"))


def brand_issue_backlog(spark: SparkSession, base_dir: str, periods: list[str] | None = None) -> DataFrame:
    """Quality issues per brand opened in each period and its year, and those
    still active at its end (default: all periods that have a KPI spec)."""
    ex = Extracts(spark, base_dir)
    if periods is None:
        periods = [r["period"] for r in ex("kpi_specs", "period").distinct().collect()]  # months
    return issue_backlog(ex("quality_issues"), periods)


def stockout_count(spark: SparkSession, base_dir: str, period: str = "202410",
                   categories: list[str] | None = None) -> DataFrame:
    """Supply-driven transport stock-outs per region and WW."""
    out = supply.stockout_count(Extracts(spark, base_dir)("stockout_snapshots"), _one(spark, period), categories)
    return out.select("category", "horizon", "value")


def stockout_count_history(spark: SparkSession, base_dir: str, categories: list[str] | None = None) -> DataFrame:
    return supply.stockout_count_history(Extracts(spark, base_dir)("stockout_snapshots"), categories)


def supplier_otif(spark: SparkSession, base_dir: str, period: str = "202410") -> DataFrame:
    """Supplier on-time-in-full percentage, YTD and MTD."""
    out = supply.supplier_otif(Extracts(spark, base_dir)("supplier_deliveries"), _one(spark, period))
    return out.select("category", "horizon", "value")


def supplier_otif_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly supplier OTIF with the five previous calendar months."""
    monthly = supply.supplier_otif_monthly(Extracts(spark, base_dir)("supplier_deliveries"))
    return trailing_months(monthly, [], "month", "value", fill=F.lit(0.0))


def brand_platform_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform code and platform for every brand spelling in batch results."""
    ex = Extracts(spark, base_dir)
    brands = ex("batch_results", "brand").distinct()
    return lookups.attach_brand_platform(brands, ex("brand_lookup")).select("brand", "platform_code", "platform")


def site_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw schedule site labels cleaned and recoded to the site master."""
    ex = Extracts(spark, base_dir)
    labels = ex("schedule_facts", "site").distinct()
    return lookups.site_recode(labels, ex("sites")).select("site", "clean_site", "platform", "display_name")


def parse_month_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month labels of schedule and issue facts read as month starts."""
    ex = Extracts(spark, base_dir)
    labels = ex("schedule_facts", "month_label").unionByName(ex("quality_issues", "month_label")).distinct()
    return labels.select("month_label", month_from_label(F.col("month_label")).alias("month_start"))


def parse_receipt_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods-receipt month names and years read as month starts."""
    pairs = Extracts(spark, base_dir)("supplier_deliveries", "receipt_month", "receipt_year").distinct()
    return pairs.select(
        "receipt_month", "receipt_year",
        month_from_name_and_year(F.col("receipt_month"), F.col("receipt_year")).alias("month_start"),
    )


def month_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each check period, the year's elapsed months and the remaining
    months (plus the constant ``000000``) used as query bindings."""
    periods = with_period_columns(Extracts(spark, base_dir)("kpi_specs", "period").distinct())
    months = F.transform(
        F.sequence(F.lit(1), F.lit(12)),
        lambda m: F.struct(
            F.format_string("%04d%02d", F.col("period_year"), m).alias("month"),
            (m <= F.month("period_start")).alias("elapsed"),
        ),
    )
    rows = F.concat(months, F.array(F.struct(F.lit("000000").alias("month"), F.lit(False).alias("elapsed"))))
    return periods.select("period", F.inline(rows))


def period_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reporting period and its label formats for every calendar date."""
    cal = Extracts(spark, base_dir)("close_calendar", "calendar_date")
    return cal.select(F.col("calendar_date").alias("run_date"), *period_labels(F.col("calendar_date")))
