"""Tables stored as folders, reruns after a stop, and odd texts."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpirecon.__main__ import typed
from kpirecon.functions.months import month_from_label
from kpirecon.functions.scores import parsed_score
from kpirecon.jobs import checks, launch
from kpirecon.operators.captures import flatten_payloads
from kpirecon.operators.compare import compare_with_tolerance
from kpirecon.plans import current_state as states
from kpirecon.plans.current_state import current_state, merge_latest
from kpirecon.plans.publish import restatements
from kpirecon.sources.sinks import completed, mark_completed, read_report_csv, write_partitions, write_report_csv
from kpirecon.streaming import jobs as streams


@pytest.mark.parametrize(("job", "table"), [(streams.launch_revision_stream, "launches"), (streams.stockout_snapshot_stream, "stockout_snapshots"),
                                            (streams.capture_stream_scores, "scorecard_captures")])
def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path, job, table):
    rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    folder = str(tmp_path / "tables")
    rows.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    want = job(spark, small_dir, out_dir=str(tmp_path / "one"))
    got = job(spark, folder, out_dir=str(tmp_path / "many"))
    assert want.count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_covered_partitions_without_rows_are_cleared(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", "1", 5), ("b", "1", 6), ("c", "2", 7)], "kpi string, period string, v int")
    write_partitions(rows, path, ["kpi", "period"])
    write_partitions(rows.filter("kpi = 'a'"), path, ["kpi", "period"], covered=rows.filter("period = '1'").select("kpi", "period"))
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [5, 7]


def test_only_complete_periods_are_recorded(spark, tmp_path):
    path = str(tmp_path / "table")
    assert completed(spark, path) == set()
    mark_completed(spark, path, ["202401", "202402"])
    mark_completed(spark, path, [])
    mark_completed(spark, path, ["202403"])
    assert completed(spark, path) == {"202401", "202402", "202403"}


def test_history_keeps_written_periods(spark, small_dir, tmp_path):
    out = str(tmp_path / "history")
    first = sorted(map(str, launch.otl_backfill_history(spark, small_dir, out_dir=out).collect()))
    stamp = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(out) for f in files if f.startswith("part-")}
    assert sorted(map(str, launch.otl_backfill_history(spark, small_dir, out_dir=out).collect())) == first
    assert stamp == {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(out) for f in files if f.startswith("part-")}
    recent = launch.otl_backfill_history(spark, small_dir, first_day="2024-01-01", out_dir=out).collect()
    assert sorted(map(str, recent)) == [x for x in first if "fiscal_month='2024" in x or "fiscal_month='202312'" in x]
    assert launch.otl_backfill_history(spark, small_dir, first_day="2030-01-01", last_day="2030-02-01", out_dir=out).collect() == []


def test_restatements_tell_added_removed_and_changed_launches(spark):
    day = dt.date(2024, 2, 11)
    before, after = dt.datetime(2024, 2, 10, 23), dt.datetime(2024, 2, 11)

    def row(launch_id, at, month=1, status="On-Time", original=1, hold="false"):
        return launch_id, at, dt.date(2024, month, 5), None, status, None, None, original, hold, "false"

    rows = [
        row(1, before), row(1, after, status="Late"),  # a hit turned into a miss
        row(2, before), row(2, before), row(2, after, month=2),  # moved to another month
        row(3, after),  # came too late for the publication
        row(4, before), row(4, after, hold="TRUE"),  # cancelled since
        row(5, before, month=3), row(5, after),  # moved into the month
        row(6, before, status=None), row(6, after, status="LATE"),  # a miss either way
        row(7, before, original=0),
    ]
    launches = spark.createDataFrame(rows, "launch_id long, modified_at timestamp_ntz, dc_plan_date date, sales_plan_date date, dc_status string, "
                                           "launch_status string, g15 string, original_record int, on_hold string, plan_cancelled string")
    got = restatements(launches.repartition(5), {"202401": day}).collect()
    assert [tuple(r) for r in got] == [("OTL-DC-WW", "202401", 4, 4, Decimal("75.0"), Decimal("50.0"), 2, 2, 1)]
    assert restatements(launches, {}).collect() == []


def test_another_bucket_count_adds_no_rows(spark, tmp_path):
    path = str(tmp_path / "state")
    rows = spark.range(40).select(F.col("id").alias("k"), F.lit(1).alias("version"))
    merge_latest(spark, rows, path, "k", [F.col("version").desc()], buckets=4)
    merge_latest(spark, rows.filter("k < 3").withColumn("version", F.lit(2)), path, "k", [F.col("version").desc()], buckets=16)
    stored = current_state(spark, path, rows.schema).collect()
    assert len(stored) == 40 and sum(r.version == 2 for r in stored) == 3


def test_a_merge_shuffles_whole_rows_once(spark, tmp_path, monkeypatch):
    rows = spark.range(40).select(F.col("id").alias("k"), F.lit(1).alias("version"))
    plans, placed, checkpoint, write = [], [], states.reliable_checkpoint, states.write_partitions
    monkeypatch.setattr(states, "reliable_checkpoint", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or checkpoint(df))
    monkeypatch.setattr(states, "write_partitions", lambda *args, **more: placed.append(more.get("placed", False)) or write(*args, **more))
    merge_latest(spark, rows, str(tmp_path / "state"), "k", [F.col("version").desc()], buckets=4)
    assert [p.count("Exchange ") for p in plans] == [1] and placed == [True]


@pytest.mark.parametrize("task_rows", [20, 500_000])
def test_merges_keep_the_newest_row_of_rare_busy_and_missing_keys(spark, tmp_path, monkeypatch, task_rows):
    monkeypatch.setattr(states, "TASK_ROWS", task_rows)
    path, schema = str(tmp_path / "state"), "k long, version long, note string"
    rows = [(k, v, None if v % 2 else f"{k} {v}") for k, n in [(1, 60), (None, 30), (2, 2), *((k, 1) for k in range(3, 40))] for v in range(n)]
    newest = {k: (k, v, note) for k, v, note in rows}
    for part in (rows[1::2] + rows[:9], rows[::2], rows[:0]):
        merge_latest(spark, spark.createDataFrame(part, schema), path, "k", [F.col("version").desc()], buckets=4)
    stored = current_state(spark, path, spark.createDataFrame([], schema).schema).collect()
    assert sorted(map(tuple, stored), key=str) == sorted(newest.values(), key=str)


def test_line_breaks_are_no_part_of_labels_and_scores(spark):
    df = spark.createDataFrame([("Oct-2024",), ("Oct-2024\n",), ("98.5",), ("98.5\r",), ("1234567890123",)], "t string")
    got = df.select(month_from_label(F.col("t")).isNotNull().alias("month"), parsed_score(F.col("t")).alias("s")).collect()
    assert [r.month for r in got] == [True, False, False, False, False]
    assert [r.s.kind for r in got] == ["invalid", "invalid", "number", "invalid", "number"]
    assert got[4].s.value == 1234567890123


def test_csv_report_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" 98% ", None), ("", "x")], "a string, b string")
    write_report_csv(rows, str(tmp_path / "report"))
    assert sorted(map(str, read_report_csv(spark, str(tmp_path / "report"), rows.toDF("A", "B").schema).collect())) == sorted(map(str, rows.toDF("A", "B").collect()))


def test_payload_edges(spark):
    texts = {
        1: '{"L1:k": {"R": "No Data", "S": ["5", "6"]}}', 2: '{"L1:k": {"R": ["1", "2"]}} junk', 3: '{"L1:k": {"R": ["1", "2"], "R": ["3", "4"]}}',
        4: '{"L1:k": {"R": ["1", "2"]}, "L1:k": {"R": ["7", "8"]}}', 5: "no json", 6: '{"L2:k": ["No Data", "No Data"]}', 7: "",
    }
    captures = spark.createDataFrame([(k, t) for k, t in texts.items()], "capture_id long, content string").select(
        "*", F.lit("payload").alias("widget"), F.current_timestamp().alias("captured_at"), F.lit("scorecard").alias("source"), F.lit("202410").alias("period"))
    got = sorted((r.capture_id, r.category, r.horizon, r.raw) for r in flatten_payloads(captures).collect())
    assert got == [(1, "S", "MTD", "6"), (1, "S", "YTD", "5"), (3, "R", "MTD", "4"), (3, "R", "YTD", "3"), (4, "R", "MTD", "8"), (4, "R", "YTD", "7"),
                   (6, "L2 Not Available", "MTD", "No Data"), (6, "L2 Not Available", "YTD", "No Data")]


def test_command_line_values_have_the_kinds_of_the_defaults():
    def job(spark, base_dir, flag=True, n=3, names=["a"], day="x"):
        """Takes one parameter of each kind."""

    assert typed(job, {"flag": "false", "n": "5", "names": "a,b", "day": "2024-01-01"}) == {"flag": False, "n": 5, "names": ["a", "b"], "day": "2024-01-01"}
    with pytest.raises(ValueError):
        typed(job, {"flag": "maybe"})


def test_long_numbers_and_small_differences_are_compared_exactly(spark):
    pairs = [("1234567890123", "1234567890123"), ("1234567890123.5", "1.5"), ("92.7%", "63.636364"), ("9" * 32, "-" + "9" * 32)]
    df = spark.createDataFrame([(*p, True, True) for p in pairs], "reported_raw string, source_raw string, has_reported boolean, has_source boolean")
    got = {r.reported_raw: (r.status, r.delta) for r in compare_with_tolerance(df, 0.5).collect()}
    assert got["1234567890123"] == ("match", 0)
    assert got["1234567890123.5"] == ("mismatch", None)
    assert got["92.7%"] == ("mismatch", Decimal("29.063636"))
    assert got["9" * 32] == ("mismatch", None)


def test_backfill_goes_on_after_a_stop_and_starts_anew_after_the_end(spark, small_dir, tmp_path, monkeypatch):
    out, write, written = str(tmp_path / "out"), checks.write_partitions, []

    def stops_at_the_second(*args, **kwargs):
        if len(written) == 1:
            written.append("stopped")
            raise RuntimeError("stopped")
        written.append("chunk")
        write(*args, **kwargs)

    monkeypatch.setattr(checks, "write_partitions", stops_at_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        checks.kpi_validation_backfill(spark, small_dir, out, chunk_months=24)
    resumed = checks.kpi_validation_backfill(spark, small_dir, out, chunk_months=24)
    assert written == ["chunk", "stopped", "chunk"]
    fresh = checks.kpi_validation_backfill(spark, small_dir, str(tmp_path / "fresh"))
    assert sorted(map(str, resumed.collect())) == sorted(map(str, fresh.collect()))

    changed = str(tmp_path / "changed")
    shutil.copytree(small_dir, changed)
    os.chmod(changed, 0o755)  # the tables may stand in a read-only folder
    spark.read.parquet(f"{small_dir}/kpi_specs.parquet").filter("kpi <> 'stockouts' AND period > '202306'").write.mode(
        "overwrite").parquet(f"{changed}/specs")
    os.rename(f"{changed}/kpi_specs.parquet", f"{changed}/old_specs")
    os.rename(f"{changed}/specs", f"{changed}/kpi_specs.parquet")
    again = checks.kpi_validation_backfill(spark, changed, out)
    want = fresh.filter("kpi <> 'stockouts' AND period > '202306'")
    assert sorted(map(str, again.collect())) == sorted(map(str, want.collect()))
