"""Jobs that explain the scorecard: why checks fail, how scores changed, what
pulls the launch rate down and how many issues stay open."""

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from kpirecon.functions.months import months_before
from kpirecon.jobs import checks, scorecard, supply
from kpirecon.operators.captures import capture_scores, score_history
from kpirecon.plans.causes import mismatch_causes
from kpirecon.plans.issue_backlog import issue_backlog
from kpirecon.plans.miss_drivers import miss_drivers, slice_counts
from kpirecon.sources.tables import read_table

COMPARISON = "kpi string, period string, scope string, category string, horizon string, reported_raw string, source_raw string, status string"


def _number(raw):
    text = (raw or "").split("%")[0].strip(" ")
    return Decimal(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None


def _equal(a, b):
    x, y = _number(a), _number(b)
    if x is None or y is None:
        return False
    if not ("." in a and "." in b):
        x, y = (v.quantize(Decimal(1), ROUND_HALF_EVEN) for v in (x, y))
    return x == y


def _causes_by_all_pairs(rows):
    out = set()
    for r in rows:
        if r["status"] != "mismatch" or _number(r["reported_raw"]) is None:
            continue
        key, found = (r["kpi"], r["period"], r["scope"], r["category"], r["horizon"]), set()
        for s in rows:
            if (s["kpi"], s["scope"]) != (r["kpi"], r["scope"]) or not _equal(r["reported_raw"], s["source_raw"]):
                continue
            same = [s[c] == r[c] for c in ("period", "category", "horizon")]
            if same == [False, True, True] and s["period"] == months_before(r["period"], 1)[0]:
                found.add(("stale_month", s["category"], s["source_raw"]))
            elif same == [True, True, False]:
                found.add(("other_horizon", s["category"], s["source_raw"]))
            elif same == [True, False, True]:
                found.add(("other_category", s["category"], s["source_raw"]))
        out |= {(*key, *f, r["reported_raw"], r["source_raw"]) for f in found or {("none", "", None)}}
    return out


def test_causes_equal_a_search_over_all_pairs(spark, small_dir, tmp_path):
    out_dir = str(tmp_path)
    rows = checks.kpi_validation_backfill(spark, small_dir, out_dir).collect()
    got = [tuple(r) for r in checks.mismatch_causes(spark, small_dir, out_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == _causes_by_all_pairs(rows) and got


def test_each_cause_is_found(spark):
    rows = [
        ("k", "202401", "", "A", "YTD", "1", "70.04%", "mismatch"),
        ("k", "202402", "", "A", "YTD", "70%", "50.0", "mismatch"),  # January's value, to whole numbers
        ("k", "202402", "", "A", "MTD", "50.0%", "60", "mismatch"),  # the other horizon
        ("k", "202402", "", "B", "MTD", "60", "61.5", "mismatch"),  # category A's value
        ("k", "202402", "", "C", "MTD", "62", "60", "mismatch"),  # B's 61.5 rounds to 62
        ("k", "202402", "", "D", "MTD", "61.4", "61.6", "mismatch"),  # both have a fraction, and differ
        ("k", "202402", "", "E", "MTD", "No Data", "61.4", "mismatch"),
        ("k", "202402", "", "F", "MTD", "61.4", None, "missing_source"),
        ("k", "202402", "x", "A", "YTD", "61.4", "9", "mismatch"),  # another scope explains nothing
        ("other", "202402", "", "A", "YTD", "9", None, "mismatch"),
    ]
    got = {(r["kpi"], r["scope"], r["category"], r["horizon"], r["cause"], r["found_category"], r["found_raw"])
           for r in mismatch_causes(spark.createDataFrame(rows, COMPARISON)).collect() if r["period"] == "202402"}
    assert got == {
        ("k", "", "A", "YTD", "stale_month", "A", "70.04%"), ("k", "", "A", "MTD", "other_horizon", "A", "50.0"),
        ("k", "", "B", "MTD", "other_category", "A", "60"), ("k", "", "B", "MTD", "other_category", "C", "60"),
        ("k", "", "C", "MTD", "other_category", "B", "61.5"), ("k", "", "C", "MTD", "other_category", "D", "61.6"),
        ("k", "", "D", "MTD", "other_category", "E", "61.4"), ("k", "x", "A", "YTD", "none", "", None),
        ("other", "", "A", "YTD", "none", "", None),
    }
    assert mismatch_causes(spark.createDataFrame([], COMPARISON)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_standing_scores_are_the_current_ones(spark, data_root, size):
    folder = f"{data_root}/{size}"
    columns = ["source", "kpi", "period", "scope", "category", "horizon", "raw"]
    standing = scorecard.score_history(spark, folder).filter("valid_to IS NULL").select(columns)
    current = capture_scores(read_table(spark, folder, "scorecard_captures")).select(columns)
    assert sorted(map(str, standing.collect())) == sorted(map(str, current.collect()))


def test_spans_of_a_score(spark):
    def card(number, day, *pairs):
        text = "\n".join(f"{name}\n6MT\nYTD\n{value}\nCMonth\n0" for name, value in pairs)
        return (number, dt.datetime(2024, 5, day), "scorecard", "k", "202404", "marker_card", "T", None, None, None, text)

    rows = [card(1, 1, ("A", "5")), card(2, 2, ("A", "5"), ("B", "1")), card(4, 3, ("A", "6")), card(3, 3, ("A", "5"), ("B", "1")),
            card(5, 4, ("A", "5"), ("B", "1"))]
    captures = spark.createDataFrame(rows, "capture_id long, captured_at timestamp, source string, kpi string, period string, widget string, "
                                           "title string, scope string, category string, horizon string, content string")
    got = [(r["category"], r["first_capture_id"], r["raw"], r["valid_to"] and r["valid_to"].day, r["captures"])
           for r in score_history(captures).filter("horizon = 'YTD'").orderBy("category", "valid_from", "first_capture_id").collect()]
    assert got == [("A", 1, "5", 3, 3), ("A", 4, "6", 4, 1), ("A", 5, "5", None, 1), ("B", 2, "1", 3, 2), ("B", 5, "1", None, 1)]
    assert score_history(captures.limit(0)).count() == 0


def test_excess_and_ties_of_slices(spark):
    def rows(n, misses, brand, country):
        return [("m", dt.date(2024, 1, 1), brand, country, None, 1, True, 0 if i < misses else 1, 1) for i in range(n)]

    launches = spark.createDataFrame(
        rows(4, 2, "A", "X") + rows(6, 0, None, "Y"), "metric string, plan_month date, brand string, country_code string, "
        "source_system string, original_record int, counted boolean, hits long, total long")
    counts = slice_counts(launches)
    got = [(r["rank"], r["brand"], r["country_code"], r["source_system"], r["total"], r["misses"], float(r["excess"]))
           for r in miss_drivers(counts).orderBy("rank").collect()]
    slices = [(None, "X", None), ("A", None, None), (None, "X", ""), ("A", None, ""), ("A", "X", None), ("A", "X", "")]
    assert got == [(i, *s, 4, 2, 1.2) for i, s in enumerate(slices, 1)]
    assert miss_drivers(counts, 2).count() == 2 and miss_drivers(counts.limit(0)).count() == 0


def test_backlog_of_a_brand(spark, small_dir):
    day = dt.date
    rows = [
        (1, 7, "a ", day(2023, 12, 5), "Open"), (2, 7, "A", day(2024, 2, 1), " closed"), (3, 7, "A", day(2024, 4, 1), None),
        (4, 8, "A", day(2024, 2, 1), "CLOSED"), (5, 8, "A", day(2024, 2, 1), "open"), (6, None, "A", day(2024, 1, 1), "open"),
        (7, 7, "B", day(2024, 4, 30), "Cancelled"),
    ]
    issues = spark.createDataFrame(rows, "record_id long, issue_id long, brand string, opened_date date, issue_status string")
    periods = ["202311", "202312", "202401", "202402", "202404"]
    got = [tuple(r) for r in issue_backlog(issues, periods).orderBy("brand", "period").collect()]
    assert got == [("202312", "A", 1, 1, 1), ("202401", "A", 0, 0, 1), ("202402", "A", 1, 1, 1), ("202404", "A", 0, 1, 2),
                   ("202404", "B", 1, 1, 0)]
    assert issue_backlog(issues, []).count() == 0 and issue_backlog(issues.limit(0), periods).count() == 0

    whole = supply.brand_issue_backlog(spark, small_dir).filter("period = '202306'")
    facts = spark.read.parquet(f"{small_dir}/quality_issues.parquet").filter(F.col("opened_date") < "2023-07-01")
    assert sorted(map(str, whole.collect())) == sorted(map(str, issue_backlog(facts, ["202306"]).collect()))
