"""Streaming results do not depend on arrival order, batch size or restarts;
publishing replaces only its period and respects the close-day gate."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpirecon.operators.captures import capture_scores
from kpirecon.plans import launches as L
from kpirecon.plans import publish as P
from kpirecon.sources.tables import read_table
from kpirecon.streaming import jobs as S
from kpirecon.streaming.partials import add_partial, open_partials


def _land(df, folder, prefix, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order of rows."""
    shuffled = df.orderBy(F.rand(seed)).repartition(parts)
    shuffled.write.mode("overwrite").parquet(os.path.join(folder, "_tmp_" + prefix))
    files = sorted(f for f in os.listdir(os.path.join(folder, "_tmp_" + prefix)) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.rename(os.path.join(folder, "_tmp_" + prefix, f), os.path.join(folder, f"{prefix}-{seed}-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_launch_stream_survives_restart(spark, small_dir, tmp_path):
    launches = read_table(spark, small_dir, "launches")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    first, second = launches.randomSplit([0.5, 0.5], seed=7)
    _land(first, landing, "launches", 3, 1)
    S.launch_revision_stream(spark, landing, out, glob="launches-*.parquet", max_files_per_trigger=1)
    _land(second, landing, "launches", 4, 2)
    got = S.launch_revision_stream(spark, landing, out, glob="launches-*.parquet", max_files_per_trigger=2)
    again = S.launch_revision_stream(spark, landing, out, glob="launches-*.parquet")
    one_shot = S.launch_revision_stream(spark, small_dir, str(tmp_path / "one"))
    assert _rows(got) == _rows(one_shot) == _rows(again)
    current = L.current_revisions(launches).select(*S.LAUNCH_STREAM_COLUMNS)
    assert _rows(got.drop("revisions")) == _rows(current)


def test_capture_stream_keeps_newest_even_when_it_arrives_first(spark, small_dir, tmp_path):
    captures = read_table(spark, small_dir, "scorecard_captures")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    newest_first = captures.orderBy(F.col("captured_at").desc())
    halves = newest_first.randomSplit([0.5, 0.5], seed=3)
    _land(halves[0], landing, "scorecard_captures", 2, 1)
    S.capture_stream_scores(spark, landing, out, glob="scorecard_captures-*.parquet", max_files_per_trigger=1)
    _land(halves[1], landing, "scorecard_captures", 3, 2)
    got = S.capture_stream_scores(spark, landing, out, glob="scorecard_captures-*.parquet", max_files_per_trigger=1)
    assert _rows(got) == _rows(capture_scores(captures))


def test_stockout_stream_counts_once_across_restarts(spark, small_dir, tmp_path):
    snaps = read_table(spark, small_dir, "stockout_snapshots")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    _land(snaps, landing, "stockout_snapshots", 10, 5)
    S.stockout_snapshot_stream(spark, landing, out, glob="stockout_snapshots-*.parquet", max_files_per_trigger=1)
    rerun = S.stockout_snapshot_stream(spark, landing, out, glob="stockout_snapshots-*.parquet")
    one_shot = S.stockout_snapshot_stream(spark, small_dir, str(tmp_path / "one"))
    assert _rows(rerun) == _rows(one_shot)


def test_few_partials_stay_however_many_batches_come(spark, tmp_path):
    schema = T.StructType.fromDDL("k string, n long")
    path = str(tmp_path / "partials")

    def add(batch_id, merge=lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))):
        rows = spark.createDataFrame([("a", 1), (str(batch_id % 2), 1)], schema)
        add_partial(open_partials(spark, path, schema), rows if batch_id != 5 else rows.limit(0), batch_id, merge, per_level=3)

    def stored():
        tables = open_partials(spark, path, schema)
        return len(tables.slots), dict(_rows(tables.read("partials").groupBy("k").agg(F.sum("n"))))

    for batch_id in range(14):
        add(batch_id)
        add(batch_id)  # replayed after a stop
        n = batch_id + 1 - (batch_id >= 5)
        parts, sums = stored()
        assert sums["a"] == n == sums["0"] + sums.get("1", 0) and parts <= 6
    before = stored()
    with pytest.raises(ValueError, match="checkpoint"):
        add(3)

    def stopped(df):
        raise RuntimeError("stopped")

    for batch_id in range(14, 18):  # one of these fills a level
        try:
            add(batch_id, stopped)
        except RuntimeError:
            assert stored() == before
            add(batch_id)
            break
        before = stored()
    else:
        pytest.fail("no level was merged")
    assert stored()[1]["a"] == batch_id


def test_gate_and_period_replacement(spark, small_dir, tmp_path):
    launches = read_table(spark, small_dir, "launches")
    calendar = read_table(spark, small_dir, "close_calendar")
    out = str(tmp_path / "otl")
    shut = P.publish_run(spark, launches, calendar, dt.date(2024, 11, 13), out)
    assert {r["gate_open"] for r in shut.collect()} == {False}
    assert not os.path.exists(out)
    first = _rows(P.publish_run(spark, launches, calendar, dt.date(2024, 11, 14), out))
    stored = _rows(spark.read.parquet(os.path.join(out, "worldwide_trend")))
    second = _rows(P.publish_run(spark, launches, calendar, dt.date(2024, 11, 14), out))
    assert first == second
    assert _rows(spark.read.parquet(os.path.join(out, "worldwide_trend"))) == stored
    with pytest.raises(LookupError):
        P.gate_is_open(calendar, dt.date(1990, 1, 1))


def test_empty_result_clears_its_period_only(spark, small_dir, tmp_path):
    launches = read_table(spark, small_dir, "launches")
    path = str(tmp_path / "monthly")
    P.replace_period_runs(spark, launches, [dt.date(2024, 10, 17), dt.date(2024, 11, 14)], path)
    before = spark.read.parquet(path).select("period").distinct().count()
    empty = launches.limit(0)
    P.replace_period_runs(spark, empty, [dt.date(2024, 11, 14)], path)
    after = spark.read.parquet(path)
    assert after.filter(F.col("period") == "202410").count() == 0
    assert after.filter(F.col("period") == "202409").count() > 0
    assert before == 2


def test_backfill_equals_one_run_per_close_day(spark, small_dir):
    launches = read_table(spark, small_dir, "launches")
    calendar = read_table(spark, small_dir, "close_calendar")
    hist = P.backfill_worldwide_trend(launches, P.close_days_between(calendar, dt.date(2021, 2, 1), dt.date(2024, 12, 31)))
    hist_rows = {(r["metric"], r["fiscal_month"]): r for r in hist.collect()}
    days = [r["calendar_date"] for r in P.close_days(calendar).orderBy("calendar_date").collect()
            if dt.date(2021, 2, 1) <= r["calendar_date"] <= dt.date(2024, 12, 31)]
    for day in (days[0], days[len(days) // 2], days[-1]):
        known = launches.filter(F.col("modified_at") < F.lit(day).cast("timestamp_ntz"))
        rows = L.metric_rows(L.live_launches(known), day)
        trend = L.worldwide_trend(L.worldwide_monthly(rows, day), day)
        period = f"{(day.replace(day=1) - dt.timedelta(days=1)):%Y%m}"
        for r in trend.filter(F.col("fiscal_month") == period).collect():
            got = hist_rows[(r["metric"], r["fiscal_month"])]
            assert tuple(got) == tuple(r), (day, r)
