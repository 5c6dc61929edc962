"""Counts that follow late revisions, and tables that change in one commit."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kpirecon.jobs import launch
from kpirecon.plans import launch_counts
from kpirecon.plans.launch_counts import apply_batches, apply_revisions, current_counts, open_counts
from kpirecon.sources.versions import VersionedTables

LAUNCHES = ("launch_id long, modified_at timestamp_ntz, brand string, country_code string, dc_plan_date date, sales_plan_date date, dc_status string, "
            "launch_status string, g15 string, original_record int, on_hold string, plan_cancelled string")


def _plain(rows):
    """Counts of the newest revisions, worked out row by row."""
    newest = {}
    for r in rows:
        if r[0] not in newest or r[1] > newest[r[0]][1]:
            newest[r[0]] = r
    counts = defaultdict(lambda: [0, 0])
    for _, _, brand, country, dc, sales, dc_status, status, g15, original, hold, cancelled in newest.values():
        if original != 1 or hold is None or cancelled is None or "TRUE" in (hold.strip(" ").upper(), cancelled.strip(" ").upper()):
            continue
        for metric, day, text in (("OTL-DC", dc, dc_status), ("OTL-G15", sales if g15 == "Yes" else None, status)):
            if day:
                cell = counts[metric, f"{day:%Y%m}", brand.strip(" ").upper(), (country or "").strip(" ").upper()]
                cell[0] += (text or "").strip(" ").upper() == "ON-TIME"
                cell[1] += 1
    return {k: tuple(v) for k, v in counts.items()}


def _counts(df):
    return {(r["metric"], r["fiscal_month"], r["brand"], r["country_code"]): (r["hits"], r["total"]) for r in df.collect()}


def test_counts_equal_a_full_count_after_each_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(launch_counts, "ID_RANGE", 10)
    pick = random.Random(5).choice
    rows = [(pick(range(40)), dt.datetime(2024, 1, 1) + dt.timedelta(hours=k * 7 % 97), pick(["a", " A", "b"]), pick(["us", None]),
             pick([None, dt.date(2024, 1, 5), dt.date(2024, 2, 5)]), pick([None, dt.date(2024, 3, 1)]), pick(["On-Time", "Late", None]),
             pick(["ON-TIME ", "x"]), pick(["Yes", "no"]), pick([1, 1, 1, 0, None]), pick(["false", "false", "TRUE", None]), "false") for k in range(97)]
    tables, seen, changed = open_counts(spark, str(tmp_path)), [], {}
    for k in range(3):
        # Batches overlap and come in any order of time.
        batch = rows[k * 30:k * 30 + 37]
        was, seen = _plain(seen), seen + batch
        now = _plain(seen)
        changed = {x: changed.get(x) if was.get(x) == now[x] else str(k) for x in now}
        apply_revisions(tables, spark.createDataFrame(batch + batch[:5], LAUNCHES), str(k), str(k))
        assert _counts(current_counts(tables)) == now
        assert {tuple(r[:4]): r["last_changed"] for r in current_counts(tables).collect()} == changed
    before = sorted(map(str, current_counts(tables).collect()))
    apply_revisions(tables, spark.createDataFrame(rows[:40], LAUNCHES), "again", "again")
    assert sorted(map(str, current_counts(open_counts(spark, str(tmp_path))).collect())) == before


def test_refresh_equals_one_count_of_the_table(spark, small_dir, tmp_path):
    got = launch.launch_cube_refresh(spark, small_dir, dt.date(2025, 3, 1), str(tmp_path)).persist()
    columns = [c.split()[0] for c in LAUNCHES.split(", ")]
    assert _counts(got) == _plain([tuple(r) for r in spark.read.parquet(f"{small_dir}/launches.parquet").select(*columns).collect()])
    assert got.filter("last_changed IS NULL").count() and got.filter("last_changed >= '202503'").count()
    again = launch.launch_cube_refresh(spark, small_dir, dt.date(2025, 3, 1), str(tmp_path))
    assert sorted(map(str, again.collect())) == sorted(map(str, got.collect()))


def test_waiting_months_are_stored_in_one_pass(spark, small_dir, tmp_path, monkeypatch):
    written, write = [], VersionedTables._write
    monkeypatch.setattr(VersionedTables, "_write", lambda self, name, *rest: written.append(name) or write(self, name, *rest))
    launch.launch_cube_refresh(spark, small_dir, out_dir=str(tmp_path))
    assert sorted(written) == ["counts", "revisions"]


def test_launches_are_read_once(spark, small_dir, tmp_path, monkeypatch):
    rows_read, launches = spark.sparkContext.accumulator(0), launch._launches(spark, small_dir)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(launch, "_launches", lambda *_: launches.mapInArrow(counted, launches.schema))
    launch.launch_cube_refresh(spark, small_dir, out_dir=str(tmp_path))
    assert rows_read.value == launches.count()


def test_rows_without_a_time_and_runs_without_rows_change_nothing(spark, tmp_path, monkeypatch):
    day = dt.date(2024, 1, 5)
    rows = [(1, dt.datetime(2023, 5, 1), "A", None, day, None, "Late", "x", "no", 1, "false", "false"),
            (1, dt.datetime(2024, 2, 1), "B", "US", day, None, None, "x", None, 1, "false", "false"),
            (2, None, "A", "US", day, None, "Late", "x", "no", 1, "false", "false")]
    waiting = [rows[:0], [*rows, rows[1]], rows]
    monkeypatch.setattr(launch, "_launches", lambda *_: spark.createDataFrame(waiting.pop(0), LAUNCHES))
    got = [(_counts(launch.launch_cube_refresh(spark, "", out_dir=str(tmp_path))), open_counts(spark, str(tmp_path)).note) for _ in range(3)]
    assert got == [({}, ""), *[({("OTL-DC", "202401", "B", "US"): (0, 1)}, "202402")] * 2]


def test_a_stop_between_waiting_batches_leaves_the_counts_after_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(launch_counts, "ID_RANGE", 10)
    pick, day = random.Random(8).choice, dt.date(2024, 1, 5)
    rows = [(pick(range(30)), dt.datetime(2024, 1, 1) + dt.timedelta(hours=k), pick(["A", "B"]), "US", pick([day, dt.date(2023, 2, 5)]), None,
             pick(["On-Time", "Late"]), "x", "no", 1, pick(["false", "false", "TRUE"]), "false") for k in range(80)]
    batches = {str(k): rows[k * 20:k * 20 + 20] for k in range(4)}

    def waiting(labels):
        return spark.createDataFrame([(*r, k) for k in labels for r in batches[k]], LAUNCHES + ", batch string")

    commit = VersionedTables.commit

    def stops(self, changes, note):
        if note == "2":
            raise RuntimeError("stopped")
        commit(self, changes, note)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "commit", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            apply_batches(open_counts(spark, str(tmp_path)), waiting("0123"), dict.fromkeys("0123", "first run"))
    tables = open_counts(spark, str(tmp_path))
    assert tables.note == "1" and _counts(current_counts(tables)) == _plain(rows[:40])
    # Other launches come next: what the stopped run left must not come into force with them.
    other = (95, dt.datetime(2024, 3, 1), "A", "US", dt.date(2022, 1, 5), None, "Late", "x", "no", 1, "false", "false")
    apply_revisions(tables, spark.createDataFrame([other], LAUNCHES), "1b", "1b")
    assert _counts(current_counts(tables)) == _plain([*rows[:40], other])
    apply_batches(tables, waiting("23"), {"2": "2", "3": "3"})
    assert _counts(current_counts(open_counts(spark, str(tmp_path)))) == _plain([*rows, other])


def test_a_stop_leaves_all_parts_as_they_were(spark, tmp_path, monkeypatch):
    path, schemas = str(tmp_path), {"a": "x long", "b": "y long"}

    def rows(name, **parts):
        return spark.createDataFrame([(v, k) for k, vs in parts.items() for v in vs], f"{name} long, part string")

    def stored():
        t = VersionedTables(spark, path, schemas)
        return t.note, sorted(map(tuple, t.read("a").collect())), sorted(map(tuple, t.read("b").collect()))

    VersionedTables(spark, path, schemas).commit({"a": (rows("x", p=[1], q=[2]), ["p", "q"]), "b": (rows("y", p=[3]), ["p"])}, "one")
    first = stored()
    assert first == ("one", [(1, "p"), (2, "q")], [(3, "p")])
    broken = rows("y", p=[4]).withColumn("y", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        VersionedTables(spark, path, schemas).commit({"a": (rows("x", p=[9]), ["p"]), "b": (broken, ["p"])}, "two")
    assert stored() == first
    for k in range(3):
        VersionedTables(spark, path, schemas).commit({"a": (rows("x", p=[k]), ["p", "q"])}, f"more {k}")
    assert stored() == ("more 2", [(2, "p")], [(3, "p")])
