"""A fact is quarantined exactly if its KPI drops it."""

import os

from pyspark.sql import functions as F

from kpirecon.jobs import checks
from kpirecon.plans import supply
from kpirecon.plans.kpis import KpiInputs


def test_quarantined_facts_are_those_the_kpis_drop(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    found = checks.source_fact_quarantine(spark, folder, str(tmp_path)).persist()
    inputs = KpiInputs.from_folder(spark, folder)

    def listed(table, *kinds):
        rows = found.filter((F.col("source_table") == table) & F.col("check").isin(*kinds))
        return {r[0] for r in rows.select("row_id").distinct().collect()}

    def kept(df, column):
        return {r[0] for r in df.select(column).collect()}

    # Every row is given a measure of its own, so that the KPI's rows name the facts they come from.
    schedule = inputs.schedule.withColumn("attainment", F.col("schedule_row_id").cast("double"))
    used = kept(supply.schedule_rows(schedule, inputs.sites), "attainment")
    assert listed("schedule_facts", "month", "site") == kept(inputs.schedule, "schedule_row_id") - {int(x) for x in used}

    lookup = inputs.brand_lookup.withColumn("platform_code", F.when(F.col("platform_code").isNotNull(), "LM")).withColumn(
        "platform", F.when(F.col("platform").isNotNull(), "Large Molecule"))
    assert listed("batch_results", "site", "brand") == kept(inputs.batches, "batch_id") - kept(supply.batch_rows(inputs.batches, lookup, inputs.sites), "batch_id")

    issues = inputs.issues.withColumn("issue_id", F.col("record_id")).withColumn("exception_level", F.lit("LEVEL 2"))
    assert listed("quality_issues", "month", "brand") == kept(issues, "record_id") - kept(supply.issue_rows(issues, lookup), "issue_id")

    deliveries = inputs.deliveries.withColumn("otif", F.col("delivery_id").cast("string"))
    used = {int(x) for x in kept(supply.delivery_rows(deliveries), "otif")}
    assert listed("supplier_deliveries", "month") == kept(deliveries, "delivery_id") - used
    assert all(listed(*x) for x in (("schedule_facts", "month"), ("schedule_facts", "site"), ("batch_results", "site"),
                                    ("quality_issues", "month"), ("supplier_deliveries", "month"), ("safety_facts", "site", "property")))
