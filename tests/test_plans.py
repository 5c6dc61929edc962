"""Plan shape: everything stays in the JVM, scans read only needed columns,
and the trailing-month window needs no join."""

import datetime as dt

from pyspark.sql import functions as F

from kpirecon.jobs import launch, supply, checks
from kpirecon.operators.captures import materialized_scores
from kpirecon.plans import launches as L
from kpirecon.plans import validation
from kpirecon.plans.kpis import KpiInputs
from kpirecon.session import reliable_checkpoint
from kpirecon.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small_dir):
    for df in (
        supply.schedule_attainment(spark, small_dir),
        supply.batch_performance(spark, small_dir),
        launch.otl_brand_trend(spark, small_dir, out_dir=None),
        checks.validate_all_kpis(spark, small_dir),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_launch_scan_reads_only_needed_columns(spark, small_dir):
    df = launch.otl_worldwide_monthly(spark, small_dir)
    plan = _plan(df)
    assert "comments" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "material_description" not in plan


def test_trend_window_has_no_join(spark, small_dir):
    rows = L.metric_rows(L.live_launches(read_table(spark, small_dir, "launches")), dt.date(2024, 11, 14))
    cube = L.launch_cube(rows)
    trend = L.worldwide_trend(L.worldwide_monthly(cube, dt.date(2024, 11, 14)), dt.date(2024, 11, 14))
    plan = _plan(trend)
    assert "Join" not in plan
    assert "Window" in plan


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    a = sorted(tuple(r) for r in supply.stockout_count_history(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in supply.stockout_count_history(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_brand_rates_come_from_a_stored_cube(spark, small_dir):
    for job in (launch.otl_brand_monthly, launch.pool_fanout):
        assert "launches" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_recomputed_kpis_are_stored_apart(spark, small_dir, monkeypatch):
    stored, store = [], validation.reliable_checkpoint

    def recorded(df):
        rows = store(df)
        stored.append(rows)
        return rows

    monkeypatch.setattr(validation, "reliable_checkpoint", recorded)
    inputs = KpiInputs.from_folder(spark, small_dir)
    checks = validation.enabled_checks(inputs.specs, ["202410"])
    scores = materialized_scores(inputs.captures.filter("period = '202410'"))
    source = validation.both_sides(inputs, checks, scores)[1]
    names = [{r.kpi for r in df.select("kpi").distinct().collect()} for df in stored]
    every = {r.kpi for r in source.select("kpi").distinct().collect()}
    assert set().union(*names) == every and len(every) > 1
    assert all(len(x) <= 1 or x <= set(validation.SAFETY_KPIS) for x in names)


def test_a_small_frame_is_stored_once_and_in_few_partitions(spark):
    passed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    sums = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().mapInArrow(counted, "k long, count long")
    stored = reliable_checkpoint(sums)
    assert stored.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert stored.count() == 7 and passed.value == 7
