"""Source facts that the KPI jobs cannot count, each with the check it fails.

Checks read a fact with the parsers and lookups of the KPI that uses it, so a
fact fails one exactly if that KPI drops it. What a KPI leaves out by choice,
such as another platform or exception level, is no failure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpirecon.functions.months import month_from_label, month_from_name_and_year
from kpirecon.functions.text import collapse_whitespace
from kpirecon.operators.lookups import attach_brand_platform
from kpirecon.operators.scoping import WORLDWIDE, scope_lists
from kpirecon.plans.kpis import KpiInputs
from kpirecon.plans.supply import delivery_count
from kpirecon.session import checked_broadcast


def failed_checks(facts: DataFrame, row_id: str, checks: dict[str, Column]) -> DataFrame:
    """``row_id`` and ``check`` for every check whose condition holds, all
    found in one scan. A row and its copies count once."""
    failed = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in checks.items()]))
    return facts.select(F.col(row_id).alias("row_id"), F.explode(failed).alias("check")).distinct()


def _mark_known(facts: DataFrame, known: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: whether the fact's ``column`` is among the values of ``known``."""
    values = known.select(column).distinct().withColumn(flag, F.lit(True))
    return facts.join(checked_broadcast(values), column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def quarantined_facts(inputs: KpiInputs) -> DataFrame:
    """``source_table``, ``row_id`` and ``check`` of every fact that fails one."""
    sites = inputs.sites
    month = month_from_label(F.col("month_label")).isNull()

    schedule = _mark_known(
        inputs.schedule.withColumn("clean_site", collapse_whitespace(F.col("site"))),
        sites.filter(F.col("platform").isNotNull()).withColumnRenamed("site_name", "clean_site"), "clean_site", "has_site")
    batches = _mark_known(attach_brand_platform(inputs.batches, inputs.brand_lookup), sites.withColumnRenamed("site_code", "site"), "site", "has_site")
    issues = attach_brand_platform(inputs.issues, inputs.brand_lookup)
    receipt = month_from_name_and_year(F.col("receipt_month"), F.col("receipt_year"))

    worldwide = sites.sparkSession.createDataFrame([(WORLDWIDE,)], "label string")
    site_ids, property_codes = scope_lists(worldwide, sites)
    safety = _mark_known(_mark_known(inputs.safety, site_ids, "site_id", "has_site"), property_codes, "property_code", "has_property")

    found = {
        "schedule_facts": failed_checks(schedule, "schedule_row_id", {
            "month": month, "site": ~F.col("has_site"), "measure": F.col("attainment").isNull()}),
        "batch_results": failed_checks(batches, "batch_id", {
            "site": ~F.col("has_site"), "brand": F.col("platform_code").isNull(), "measure": F.col("status").isNull()}),
        "quality_issues": failed_checks(issues, "record_id", {"month": month, "brand": F.col("platform").isNull()}),
        "supplier_deliveries": failed_checks(inputs.deliveries, "delivery_id", {
            "month": receipt.isNull(),
            "measure": delivery_count(F.col("otif")).isNull() | delivery_count(F.col("total_deliveries")).isNull()}),
        "safety_facts": failed_checks(safety, "safety_row_id", {"site": ~F.col("has_site"), "property": ~F.col("has_property")}),
    }
    return reduce(DataFrame.unionByName, (rows.select(F.lit(table).alias("source_table"), "row_id", "check") for table, rows in found.items()))
