"""Jobs without a reference statement, checked against brute-force pandas
versions, exact round trips or stated error bounds."""

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from kpirecon.jobs import checks, launch, safety, scorecard, supply
from kpirecon.operators.captures import capture_scores
from kpirecon.sources.tables import read_table


def _pdf(spark, folder, table):
    return read_table(spark, folder, table).toPandas()


def _scope(sites: pd.DataFrame, label: str):
    if label == "WW":
        m = sites
    else:
        def hit(col):
            return sites[col].fillna("").str.contains(label, regex=False)

        m = sites[hit("site_cluster") | hit("site_name") | hit("region")]
    ids = {x for x in m["site_id"] if x != "TBC"} | {"0000-0000"}
    props = {("0000" if x is None or (isinstance(x, float) and math.isnan(x)) else x) for x in m["property_code"]}
    props = {x for x in props if x != "TBC"} | {"0000"}
    return ids, props


def _sum(series):
    s = series.dropna()
    return None if s.empty else int(s.sum())


@pytest.mark.parametrize("period", ["202410", "202403"])
def test_safety_kpis_match_brute_force(spark, small_dir, period):
    sites = _pdf(spark, small_dir, "sites")
    facts = _pdf(spark, small_dir, "safety_facts")
    facts["reporting_date"] = pd.to_datetime(facts["reporting_date"]).dt.date
    labels = ["WW", "EMEA", "NA", "LATAM-SOUTH", "Riverton", "nothing"]
    start = dt.date(int(period[:4]), int(period[4:]), 1)
    end = start + dt.timedelta(days=1)
    inc = {(r["category"], r["horizon"]): r["value"]
           for r in safety.safety_incidents(spark, small_dir, period, labels).collect()}
    pct = {(r["category"], r["horizon"]): r["value"]
           for r in safety.safety_controls_pct(spark, small_dir, period, labels).collect()}
    for label in labels:
        ids, props = _scope(sites, label)
        scoped = facts[facts["site_id"].isin(ids) & facts["property_code"].isin(props)]
        ytd = scoped[(scoped["reporting_date"] >= start.replace(month=1)) & (scoped["reporting_date"] <= end)]
        mtd = scoped[(scoped["reporting_date"] >= start) & (scoped["reporting_date"] <= end)]
        assert inc[(label, "MTD")] == _sum(mtd["incidents"])
        assert inc[(label, "YTD")] == _sum(ytd["incidents_ytd"])
        c, r = _sum(mtd["controlled"]), _sum(mtd["reported"])
        cy, ry = _sum(ytd["controlled_ytd"]), _sum(ytd["reported_ytd"])

        def p(n, d):
            if n is None or d is None:
                return None
            if d == 0:
                return 100.0 if n == 0 else 0.0
            return 100 * n / d

        if p(c, r) is None:
            assert pct[(label, "MTD")] is None
        else:
            assert pct[(label, "MTD")] == pytest.approx(p(c, r))
        want_ytd = None if c is None or r is None else p(cy, ry)
        if want_ytd is None:
            assert pct[(label, "YTD")] is None
        else:
            assert pct[(label, "YTD")] == pytest.approx(want_ytd)


def test_score_matrix_is_a_pivot_of_scores(spark, small_dir):
    scores = capture_scores(read_table(spark, small_dir, "scorecard_captures")).toPandas()
    otif = scores[scores["kpi"] == "otif_delivery"]
    want = {}
    for _, r in otif.iterrows():
        date = dt.date(int(r["period"][:4]), int(r["period"][4:]), 1).strftime("%Y_%b")
        key = (date, r["scope"], r["category"])
        col = f"{r['horizon']}_{'SCORECARD' if r['source'] == 'scorecard' else 'OTIF_DASHBOARD'}"
        want.setdefault(key, {})[col] = r["raw"]
    got = {(r["DATE"], r["SCOPE"], r["CATEGORY"]): {k: v for k, v in r.asDict().items()
                                                    if k not in ("DATE", "SCOPE", "CATEGORY") and v is not None}
           for r in scorecard.score_matrix(spark, small_dir).collect()}
    assert got == want


def test_report_csv_round_trip(spark, small_dir, tmp_path):
    run_ts = dt.datetime(2024, 11, 14, 6, 0, 0)
    back = scorecard.report_csv_sink(spark, small_dir, run_ts=run_ts, out_dir=str(tmp_path / "r1")).collect()
    again = scorecard.report_csv_sink(spark, small_dir, run_ts=run_ts, out_dir=str(tmp_path / "r1")).collect()
    matrix = sorted((tuple(r) for r in scorecard.score_matrix(spark, small_dir).collect()), key=repr)
    got = sorted((tuple(r)[:-1] for r in back), key=repr)
    assert got == matrix
    assert {r["RUN_TS"] for r in back} == {run_ts}
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, back), key=repr)
    header = open(next(p for p in (tmp_path / "r1").iterdir() if p.suffix == ".csv")).readline().strip()
    assert header == "DATE,SCOPE,CATEGORY,YTD_SCORECARD,YTD_OTIF_DASHBOARD,MTD_SCORECARD,MTD_OTIF_DASHBOARD,RUN_TS"


def test_validation_rows_use_the_kpi_jobs(spark, small_dir, tmp_path):
    comparison = {(r["category"], r["horizon"]): r for r in
                  checks.validate_schedule_attainment(spark, small_dir, out_dir=str(tmp_path)).collect()}
    source = {(r["category"], r["horizon"]): r["raw"] for r in supply.schedule_attainment(spark, small_dir).collect()}
    scores = capture_scores(read_table(spark, small_dir, "scorecard_captures"))
    reported = {(r["category"], r["horizon"]): r["raw"] for r in scores.filter(
        "source = 'scorecard' AND kpi = 'schedule_attainment' AND period = '202410'").collect()}
    assert set(comparison) == set(source) | set(reported)
    for key, row in comparison.items():
        assert row["source_raw"] == source.get(key)
        assert row["reported_raw"] == reported.get(key)
        if key not in reported:
            assert row["status"] == "missing_reported"
        elif key not in source:
            assert row["status"] == "missing_source"


def test_backfill_rows_equal_single_period_runs(spark, small_dir, tmp_path):
    back = checks.kpi_validation_backfill(spark, small_dir, out_dir=str(tmp_path))
    for period in ("202410", "202101"):
        want = sorted(tuple(r) for r in checks.validate_all_kpis(spark, small_dir, period).collect())
        got = sorted(tuple(r) for r in back.filter(back.period == period).collect())
        assert got == want


def test_approximate_issue_counts_within_bounds(spark, small_dir):
    exact = {}
    got = {(r["brand"], r["fiscal_month"]): r["issues"] for r in supply.approx_issue_count(spark, small_dir).collect()}
    months = {m.lower(): i for i, m in enumerate(
        ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"], start=1)}
    months.update({m.lower(): i for i, m in enumerate(
        ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
         "November", "December"], start=1)})
    for _, r in _pdf(spark, small_dir, "quality_issues").iterrows():
        m = re.fullmatch(r"([A-Za-z]+)-([0-9]{4})", r["month_label"])
        if not m or m.group(1).lower() not in months or pd.isna(r["issue_id"]):
            continue
        key = (r["brand"].strip(" ").upper(), f"{m.group(2)}{months[m.group(1).lower()]:02d}")
        exact.setdefault(key, set()).add(int(r["issue_id"]))
    assert set(got) == set(exact)
    for key, ids in exact.items():
        n = len(ids)
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n


def test_delay_quantiles_within_one_percent_of_rank(spark, small_dir):
    live = launch.launch_conform(spark, small_dir).select("launch_id")
    ids = {r[0] for r in live.collect()}
    raw = _pdf(spark, small_dir, "launches")
    cur = raw.sort_values("modified_at").groupby("launch_id").tail(1)
    cur = cur[cur["launch_id"].isin(ids)].dropna(subset=["sales_actual_date", "sales_plan_date"])
    cur = cur.assign(delay=(pd.to_datetime(cur["sales_actual_date"]) - pd.to_datetime(cur["sales_plan_date"])).dt.days,
                     region=cur["region"].fillna("UNKNOWN"),
                     plan_year=pd.to_datetime(cur["sales_plan_date"]).dt.year)
    got = {(r["region"], r["plan_year"]): r for r in launch.launch_delay_quantiles(spark, small_dir).collect()}
    for (region, year), g in cur.groupby(["region", "plan_year"]):
        row = got[(region, year)]
        values = sorted(g["delay"])
        n = len(values)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1
    assert os.path.isdir(small_dir)


def test_stored_scores_equal_returned_rows(spark, small_dir, tmp_path):
    returned = sorted(tuple(r) for r in scorecard.capture_ingest_scores(spark, small_dir, str(tmp_path)).collect())
    again = sorted(tuple(r) for r in scorecard.capture_ingest_scores(spark, small_dir, str(tmp_path)).collect())
    stored = sorted(tuple(r) for r in scorecard.read_scores(spark, str(tmp_path)).collect())
    assert returned == stored == again
