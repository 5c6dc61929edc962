"""Business rules on small inputs built in the tests (all rows are made up
for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpirecon.functions.months import month_from_label, month_from_name_and_year, period_labels, periods_frame
from kpirecon.functions.numbers import pct_half_even, pct_half_up, safe_percentage, safe_quotient
from kpirecon.functions.text import live_row, normalize_sku
from kpirecon.operators.compare import align, category_drift, compare_strict, compare_with_tolerance, verdicts
from kpirecon.operators.scoping import hierarchy_children, scope_facts, scope_lists, scope_sites
from kpirecon.operators.trailing import trailing_months
from kpirecon.plans import launches as L
from kpirecon.plans import safety, supply

KEY = ["kpi", "period", "scope", "category", "horizon"]

COMPARISONS = [
    # reported, source, tolerance mode, strict mode
    ("98.5%", "98%", "match", "match"),
    ("99.5%", "99%", "mismatch", "mismatch"),
    ("100.0%", "100%", "match", "match"),
    ("100.6", "100.00", "mismatch", "mismatch"),
    ("92.66%", "92.49%", "match", "mismatch"),
    ("1.1", "0.6", "match", "mismatch"),
    ("98.50", "98.5", "match", "mismatch"),
    ("N/A", "N/A", "match", "match"),
    ("NA", "N/A", "mismatch", "mismatch"),
    ("TBD", "0", "mismatch", "mismatch"),
    ("abc", "1", "invalid", "invalid"),
    ("98.5%*", "98.5", "match", "match"),
    ("--", "1", "invalid", "invalid"),
]


def _pairs(spark, rows):
    rep = spark.createDataFrame(
        [("k", "p", "", f"c{i}", "YTD", r) for i, (r, *_rest) in enumerate(rows) if r is not None],
        "kpi string, period string, scope string, category string, horizon string, raw string")
    src = spark.createDataFrame(
        [("k", "p", "", f"c{i}", "YTD", s) for i, (_r, s, *_rest) in enumerate(rows) if s is not None],
        "kpi string, period string, scope string, category string, horizon string, raw string")
    return align(rep, src, KEY)


def test_comparison_rules(spark):
    aligned = _pairs(spark, COMPARISONS)
    tol = {r["category"]: r["status"] for r in compare_with_tolerance(aligned, 0.5).collect()}
    strict = {r["category"]: r["status"] for r in compare_strict(aligned).collect()}
    for i, (_r, _s, want_tol, want_strict) in enumerate(COMPARISONS):
        assert tol[f"c{i}"] == want_tol, COMPARISONS[i]
        assert strict[f"c{i}"] == want_strict, COMPARISONS[i]


def test_missing_sides_and_delta(spark):
    aligned = _pairs(spark, [("95%", None), (None, "95%"), ("97.25", "97.0")])
    out = {r["category"]: r for r in compare_with_tolerance(aligned, 0.5).collect()}
    assert out["c0"]["status"] == "missing_source"
    assert out["c1"]["status"] == "missing_reported"
    assert out["c2"]["delta"] == Decimal("0.250000")


def test_wider_tolerance_never_adds_a_mismatch(spark):
    aligned = _pairs(spark, COMPARISONS)
    narrow = {r["category"]: r["status"] for r in compare_with_tolerance(aligned, 0.1).collect()}
    wide = {r["category"]: r["status"] for r in compare_with_tolerance(aligned, 2.0).collect()}
    for k, v in wide.items():
        if v == "mismatch":
            assert narrow[k] == "mismatch"


def test_cancel_flags(spark):
    df = spark.createDataFrame([("false", "false"), (" true ", "false"), (None, "false"), ("Yes", "FALSE")],
                               "a string, b string")
    kept = [tuple(r) for r in df.filter(live_row(F.col("a"), F.col("b"))).collect()]
    assert kept == [("false", "false"), ("Yes", "FALSE")]


def test_normalize_sku(spark):
    df = spark.createDataFrame([("00-12a.b",), ("000",), (None,), (" 7781 ",), ("ä0x",)], "m string")
    assert [r[0] for r in df.select(normalize_sku(F.col("m"))).collect()] == ["12AB", "", "1", "7781", "X"]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (0, 0), (1, 2000), (3, 2000)], "h long, n long")
    out = df.select(pct_half_up(F.col("h"), F.col("n")).alias("up"), pct_half_even(F.col("h"), F.col("n")).alias("even"),
                    pct_half_up(F.col("h"), F.col("n"), 2).alias("up2")).collect()
    assert [r["up"] for r in out] == [Decimal("6.3"), Decimal("33.3"), None, Decimal("0.1"), Decimal("0.2")]
    assert [r["even"] for r in out] == [6.2, 33.3, 0.0, 0.0, 0.2]
    assert out[0]["up2"] == Decimal("6.25")


def test_safe_ratios(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (3, 0), (None, 2)], "n long, d long")
    out = df.select(safe_quotient(F.col("n"), F.col("d")), safe_percentage(F.col("n"), F.col("d"))).collect()
    assert [tuple(r) for r in out] == [(0.25, 25.0), (0.0, 100.0), (0.0, 0.0), (None, None)]


def test_month_parsing(spark):
    df = spark.createDataFrame([("Oct-2024",), ("OCTOBER-2024",), ("2024-10",), ("n/a",), (" Oct-2024",), ("Sept-2024",)],
                               "m string")
    got = [r[0] for r in df.select(month_from_label(F.col("m"))).collect()]
    assert got == [dt.date(2024, 10, 1), dt.date(2024, 10, 1), None, None, None, None]
    df = spark.createDataFrame([("aug", "2023.0"), ("AUGUST", "2023"), ("unknown", "2023"), (None, "2023"), ("May", "20x3")],
                               "m string, y string")
    got = [r[0] for r in df.select(month_from_name_and_year(F.col("m"), F.col("y"))).collect()]
    assert got == [dt.date(2023, 8, 1), dt.date(2023, 8, 1), None, None, None]


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.date(2001, 1, 11),)], "d date")
    r = df.select(*period_labels(F.col("d"))).first()
    assert (r["period_start"], r["yyyymm"], r["yyyy_mon"], r["mon_yyyy"], r["mmyyyy"]) == (
        dt.date(2000, 12, 1), "200012", "2000_Dec", "Dec-2000", "122000")


def test_trailing_months_use_calendar_gaps(spark):
    df = spark.createDataFrame([("m", "202401", 10), ("m", "202402", 20), ("m", "202404", 40)],
                               "k string, month string, v int")
    out = trailing_months(df, ["k"], "month", "v").filter(F.col("month") == "202404").first()
    assert [out[f"prev{k}"] for k in range(1, 6)] == [0, 20, 10, 0, 0]


def _launch(lid, brand, pool, original, status, g15="Yes", plan=dt.date(2024, 3, 5)):
    return (lid, brand, pool, original, plan, status, plan, status, g15, "false", "false",
            dt.datetime(2024, 5, 1), "C1", "Country")


LAUNCH_SCHEMA = ("launch_id long, brand string, pool string, original_record int, dc_plan_date date, "
                 "dc_status string, sales_plan_date date, launch_status string, g15 string, on_hold string, "
                 "plan_cancelled string, modified_at timestamp_ntz, country_code string, country_name string")


def test_pooled_brands_share_the_pool_rate(spark):
    rows = [
        _launch(1, "A", "P", 1, "On-Time"),
        _launch(2, "A", "P", 1, "Late"),
        _launch(3, " b", "P", 0, "On-Time", g15="No"),
        _launch(4, "C", None, 0, " on-time "),
        _launch(5, "C", "", 1, "Late"),
    ]
    live = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    monthly = L.brand_monthly(L.metric_rows(live, dt.date(2024, 11, 14)))
    dc = {(r["metric_id"], r["pool"]): (r["hits"], r["total"], r["rate"]) for r in monthly.collect()
          if r["metric_id"].endswith("-OTL-DC")}
    assert dc[("A-OTL-DC", "P")] == (1, 2, Decimal("50.0"))
    assert dc[("B-OTL-DC", "P")] == (1, 2, Decimal("50.0"))
    assert dc[("C-OTL-DC", "null")] == (1, 2, Decimal("50.0"))


def test_country_counts_store_hits_times_100(spark):
    rows = [_launch(1, "A", None, 1, "On-Time"), _launch(2, "A", None, 1, "On-Time"), _launch(3, "A", None, 1, "Late")]
    live = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    out = L.country_monthly(L.metric_rows(live, dt.date(2024, 11, 14))).filter(
        F.col("kpi_name") == "On-Time Launch (DC)").first()
    assert (out["hits_x100"], out["total"], out["rate"]) == (Decimal("200"), 3, Decimal("66.67"))


def test_scoping_lists_are_independent(spark):
    sites = spark.createDataFrame(
        [("S1", "P1", "Alpha", "CL-1", "EMEA"), ("S2", "P2", "Beta", "CL-1", "EMEA"), ("TBC", None, "Gamma", "X", "NA")],
        "site_id string, property_code string, site_name string, site_cluster string, region string")
    labels = spark.createDataFrame([("CL-1",), ("WW",), ("NOPE",)], "label string")
    lists = {r["label"]: (r["site_ids"], r["property_codes"]) for r in scope_sites(labels, sites).collect()}
    assert lists["CL-1"] == (["0000-0000", "S1", "S2"], ["0000", "P1", "P2"])
    assert lists["WW"][0] == ["0000-0000", "S1", "S2"]
    assert lists["NOPE"] == (["0000-0000"], ["0000"])
    facts = spark.createDataFrame([(1, "S1", "P2"), (2, "S1", None), (3, "S9", "P1")],
                                  "safety_row_id long, site_id string, property_code string")
    ls, lp = scope_lists(labels, sites)
    got = sorted((r["label"], r["safety_row_id"]) for r in scope_facts(facts, ls, lp).collect())
    assert got == [("CL-1", 1), ("WW", 1)]


def test_hierarchy_takes_first_level_with_members(spark):
    sites = spark.createDataFrame(
        [("R", "", "X", "none", "C1"), ("R", None, "Y", "SC", "C2"), ("Q", "none", "", None, None)],
        "region string, sub_region string, site_cluster string, sub_cluster string, country string")
    got = sorted(tuple(r) for r in hierarchy_children(sites).collect())
    assert got == [("R", "site_cluster", "X"), ("R", "site_cluster", "Y")]


def test_safety_na_rules(spark):
    sums = spark.createDataFrame([("202410", "L", None, None, None, 9, 10, 7)],
                                 "period string, label string, controlled long, reported long, incidents long, "
                                 "controlled_ytd long, reported_ytd long, incidents_ytd long")
    pct = {r["horizon"]: r["value"] for r in safety.controls_pct(sums).collect()}
    assert pct == {"YTD": None, "MTD": None}
    inc = {r["horizon"]: r["value"] for r in safety.incidents(sums).collect()}
    assert inc == {"YTD": 7, "MTD": None}


def test_issue_count_counts_null_once(spark):
    issues = spark.createDataFrame(
        [(1, "Brand", "LEVEL 2", "Oct-2024"), (1, "Brand", "level 2 ", "Oct-2024"), (2, "Brand", "LEVEL 2", "Sep-2024"),
         (None, "Brand", "LEVEL 2", "Oct-2024"), (3, "Brand", "LEVEL 3", "Oct-2024")],
        "issue_id long, brand string, exception_level string, month_label string")
    lookup = spark.createDataFrame([(1, "brand", "LM", "Large Molecule")],
                                   "line_no int, brand string, platform_code string, platform string")
    out = {r["horizon"]: r["value"] for r in supply.issue_count(issues, lookup, periods_frame(spark, ["202410"])).collect()}
    assert out == {"YTD": 3, "MTD": 2}


def test_category_drift(spark):
    expected = spark.createDataFrame([("k", "A"), ("k", "B")], "kpi string, category string")
    seen = spark.createDataFrame([("k", "A"), ("k", "A"), ("k", "C")], "kpi string, category string")
    got = sorted(tuple(r) for r in category_drift(expected, seen, ["kpi"]).select("category", "drift").collect())
    assert got == [("B", "missing"), ("C", "new")]


@pytest.mark.parametrize("allowed,flag", [(0, True), (1, False)])
def test_verdicts(spark, allowed, flag):
    comp = spark.createDataFrame([("a", "match"), ("a", "mismatch"), ("b", "match")], "kpi string, status string")
    out = {r["kpi"]: r for r in verdicts(comp, allowed).collect()}
    assert out["a"]["failures"] == 1 and out["a"]["flagged"] is flag
    assert all(r["run_flagged"] is flag for r in out.values())
