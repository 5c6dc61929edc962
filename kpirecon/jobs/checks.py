"""Jobs reconciling recomputed KPIs with the scorecard."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpirecon.functions.months import check_period
from kpirecon.operators.captures import materialized_scores
from kpirecon.operators.compare import verdicts
from kpirecon.plans import validation as V
from kpirecon.plans.causes import mismatch_causes as explained
from kpirecon.plans.kpis import DEFINED_KPIS, KpiDefinition, KpiInputs, captured, on_time_launch, recomputed
from kpirecon.plans.quarantine import quarantined_facts
from kpirecon.session import reliable_checkpoint, work_path
from kpirecon.sources.sinks import completed, mark_completed, read_partitioned, write_partitions


def _inputs(spark: SparkSession, base_dir: str) -> KpiInputs:
    return KpiInputs.from_folder(spark, base_dir)


def validate_all_kpis(spark: SparkSession, base_dir: str, period: str = "202410",
                      out_dir: str | None = None) -> DataFrame:
    """Every enabled KPI check of the period, recomputed, aligned with the
    scorecard, judged with the spec's tolerance and stored in the report table."""
    report = report_table_sink(spark, base_dir, period, out_dir)
    return report.filter(F.col("record_type") == "comparison").select(*V.COMPARISON_COLUMNS)


def _validate_one(spark: SparkSession, base_dir: str, kpis: list[str], period: str, out_dir: str | None,
                  with_drift: bool, definitions: Sequence[KpiDefinition] = ()) -> DataFrame:
    check_period(period)
    inputs = _inputs(spark, base_dir)
    checks = V.forced_checks(spark, inputs.specs, kpis, [period])
    scores = materialized_scores(inputs.captures.filter(F.col("period") == period))
    reported, source = V.both_sides(inputs, checks, scores, definitions)
    if with_drift:
        drift_rows = V.drift(checks.filter(F.col("expected").isNotNull()), reported, source)
    else:
        drift_rows = spark.createDataFrame([], "kpi string, period string, category string, drift string")
    comparison = reliable_checkpoint(V.reconcile(checks, reported, source))
    path = out_dir or work_path(spark, "kpi_report", base_dir)
    write_partitions(V.report_rows(comparison, drift_rows), path, ["kpi", "period"])
    return comparison


def validate_schedule_attainment(spark: SparkSession, base_dir: str, period: str = "202410",
                                 out_dir: str | None = None) -> DataFrame:
    return _validate_one(spark, base_dir, ["schedule_attainment"], period, out_dir, True)


def validate_batch_performance(spark: SparkSession, base_dir: str, period: str = "202410",
                               out_dir: str | None = None) -> DataFrame:
    return _validate_one(spark, base_dir, ["batch_performance"], period, out_dir, True)


def validate_issue_count(spark: SparkSession, base_dir: str, period: str = "202410",
                         out_dir: str | None = None) -> DataFrame:
    return _validate_one(spark, base_dir, ["issue_count"], period, out_dir, True)


def validate_stockouts(spark: SparkSession, base_dir: str, period: str = "202410",
                       out_dir: str | None = None) -> DataFrame:
    return _validate_one(spark, base_dir, ["stockouts"], period, out_dir, True)


def validate_supplier_otif(spark: SparkSession, base_dir: str, period: str = "202410",
                           out_dir: str | None = None) -> DataFrame:
    return _validate_one(spark, base_dir, ["supplier_reliability"], period, out_dir, True)


def validate_safety_kpis(spark: SparkSession, base_dir: str, period: str = "202410",
                         out_dir: str | None = None) -> DataFrame:
    """The three nested safety KPIs; drift is not judged for nested KPIs."""
    return _validate_one(spark, base_dir, list(V.SAFETY_KPIS), period, out_dir, False)


def category_drift(spark: SparkSession, base_dir: str, period: str = "202410") -> DataFrame:
    """Missing and new categories of the period's enabled flat checks."""
    check_period(period)
    inputs = _inputs(spark, base_dir)
    checks = V.enabled_checks(inputs.specs, [period], flat_only=True)
    scores = materialized_scores(inputs.captures.filter(F.col("period") == period))
    return V.drift(checks, *V.both_sides(inputs, checks, scores))


def mismatch_list(spark: SparkSession, base_dir: str, period: str = "202410") -> DataFrame:
    """Every failing horizon and category of the period's checks."""
    comparison = validate_all_kpis(spark, base_dir, period)
    return comparison.filter(F.col("status") != "match").select(
        "kpi", "scope", "category", "horizon", "status", "reported_raw", "source_raw"
    )


def kpi_verdicts(spark: SparkSession, base_dir: str, period: str = "202410", allowed: int = 0) -> DataFrame:
    """Failures per KPI and whether the run is flagged."""
    return verdicts(validate_all_kpis(spark, base_dir, period), allowed)


def report_table_sink(spark: SparkSession, base_dir: str, period: str = "202410",
                      out_dir: str | None = None, definitions: Sequence[KpiDefinition] = ()) -> DataFrame:
    """Store the period's comparison rows and category drift in one table
    partitioned by kpi and period (a rerun replaces only those partitions);
    returns the stored rows of the period. KPIs in ``definitions`` come on top
    of the built-in ones or take their place."""
    check_period(period)
    inputs = _inputs(spark, base_dir)
    names = [d.name for d in definitions]
    checks = V.enabled_checks(inputs.specs, [period])
    if names:
        checks = reliable_checkpoint(checks.unionByName(V.unspecified_checks(inputs.specs, names, [period])))
    scores = materialized_scores(inputs.captures.filter(F.col("period") == period))
    reported, source = V.both_sides(inputs, checks, scores, definitions)
    drift_rows = V.drift(V.enabled_checks(inputs.specs, [period], flat_only=True), reported, source)
    path = out_dir or work_path(spark, "kpi_report_table", base_dir)
    rows = reliable_checkpoint(V.report_rows(V.reconcile(checks, reported, source, names), drift_rows))
    written = checks.select("kpi", "period").distinct()
    write_partitions(rows, path, ["kpi", "period"], covered=written)
    stored = read_partitioned(spark, path, V.REPORT_SCHEMA).join(written, on=["kpi", "period"], how="left_semi")
    return stored.select(*V.REPORT_COLUMNS)


def custom_kpi_validation(spark: SparkSession, base_dir: str, period: str = "202410",
                          definitions: Sequence[KpiDefinition] = tuple(DEFINED_KPIS), out_dir: str | None = None) -> DataFrame:
    """The period's KPI checks with KPIs that the caller defines. By default
    these are the on-time launch card against the launch export and the delivery
    card against its dashboard."""
    path = out_dir or work_path(spark, "kpi_report_custom", base_dir)
    report = report_table_sink(spark, base_dir, period, path, definitions)
    return report.filter(F.col("record_type") == "comparison").select(*V.COMPARISON_COLUMNS)


def source_fact_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every source fact that a KPI job drops or cannot count, with the reason,
    written as a table for the data owners, a partition for each source."""
    path = out_dir or work_path(spark, "fact_quarantine", base_dir)
    quarantined_facts(_inputs(spark, base_dir)).write.mode("overwrite").partitionBy("source_table").parquet(path)
    stored = read_partitioned(spark, path, T.StructType.fromDDL("row_id long, check string, source_table string"))
    return stored.select("source_table", "row_id", "check")


def kpi_validation_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            chunk_months: int = 12) -> DataFrame:
    """Reconcile every period that has specs, in ascending order, and collect
    all results in the report table (one partition per kpi and period).

    Periods are processed in chunks of ``chunk_months``, each one multi-period
    job. A run that was stopped goes on at the first period not recorded as
    complete. After a finished run the next one computes every period again, so
    corrected facts show; it writes beside the finished one. A period's rows
    depend only on its own specs and facts.
    """
    inputs = _inputs(spark, base_dir)
    path = out_dir or work_path(spark, "kpi_backfill", base_dir)
    periods = sorted(r["period"] for r in inputs.specs.select("period").distinct().collect())
    records = completed(spark, path)
    run = sum(r.endswith(":end") for r in records)
    todo = [p for p in periods if f"{run}:{p}" not in records]
    table = os.path.join(path, f"run={run % 2}")
    if len(todo) == len(periods):  # rows of the run before the last one
        spark.createDataFrame([], V.REPORT_SCHEMA).drop("kpi", "period").write.mode("overwrite").parquet(table)
    scores = materialized_scores(inputs.captures.filter(F.col("period").isin(todo)))
    for i in range(0, len(todo), chunk_months):
        chunk = todo[i:i + chunk_months]
        checks = V.enabled_checks(inputs.specs, chunk)
        comparison = V.reconcile(checks, *V.both_sides(inputs, checks, scores))
        rows = V.report_rows(comparison, spark.createDataFrame([], "kpi string, period string, category string, drift string"))
        write_partitions(rows, table, ["kpi", "period"])
        mark_completed(spark, path, [f"{run}:{p}" for p in chunk])
    mark_completed(spark, path, [f"{run}:end"])
    stored = read_partitioned(spark, table, V.REPORT_SCHEMA).filter(F.col("record_type") == "comparison")
    return stored.select(*V.COMPARISON_COLUMNS)


def mismatch_causes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Why checks of any period fail: the scorecard shows last month's value,
    the other horizon's or another category's."""
    return explained(kpi_validation_backfill(spark, base_dir, out_dir))


def validate_on_time_launch(spark: SparkSession, base_dir: str, period: str = "202410", metric: str = "OTL-DC",
                            out_dir: str | None = None) -> DataFrame:
    """The scorecard's on-time launch card (category ``LM & SM``) against the
    worldwide OTL rate recomputed from the launch export: YTD is the year's
    rate through the period, the month is the period's rate, both rendered
    with one decimal. ``metric`` picks OTL-DC or OTL-G15."""
    card = KpiDefinition("on_time_launch", captured("on_time_launch"), recomputed(partial(on_time_launch, metric=metric)))
    return _validate_one(spark, base_dir, ["on_time_launch"], period, out_dir, True, [card])
