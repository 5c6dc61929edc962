"""Widget parsing against a plain-Python reading of the same rules, on cards
made up for the tests (odd shapes included) and on the captured table."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from kpirecon.jobs import scorecard
from kpirecon.operators import captures as C
from kpirecon.sources.tables import SCHEMAS, read_table


def py_marker(text):
    lines = [x for x in text.split("\n") if x not in ("", "\t")]
    if "No scorecard data available" in lines:
        return {"L2 Not Available": ("No Data", "No Data")}
    sixes = [i for i, x in enumerate(lines) if x == "6MT"]
    out = {}
    for s in [i for i in sixes if i > 0]:
        stop = min([t for t in sixes if t > s], default=len(lines))
        ys = [j for j in range(s + 1, stop) if lines[j] == "YTD"]
        ms = [j for j in range(s + 1, stop) if lines[j] == "CMonth"]
        ytd = lines[ys[0] + 1] if ys and ys[0] + 1 < len(lines) else None
        mtd = lines[ms[0] + 1] if ms and ms[0] + 1 < len(lines) else None
        if ytd is not None and mtd is not None:
            out[lines[s - 1]] = (ytd, mtd)
    return out


def py_offset(title, text):
    lines = text.split("\n")
    if title == "OTIF by Region":
        labels, scope = C.REGION_LABELS, ""
    elif title.startswith("Failure Modes "):
        labels, scope = C.FAILURE_MODE_LABELS, title.split(" ")[-1]
    else:
        return {}
    out = {}
    for label in labels:
        if label in lines:
            i = lines.index(label)
            for h, k in (("YTD", 2), ("MTD", 3)):
                if i + k < len(lines):
                    out[(scope, label, h)] = lines[i + k]
    return out


def py_payload(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return {}
    if not isinstance(obj, dict):
        return {}
    out = {}
    for key, val in obj.items():
        scope, _, kpi = key.partition(":")
        if isinstance(val, dict):
            for cat, pair in val.items():
                out[(scope, kpi, cat, "YTD")] = pair[0] if len(pair) > 0 else None
                out[(scope, kpi, cat, "MTD")] = pair[1] if len(pair) > 1 else None
        elif isinstance(val, list):
            out[(scope, kpi, "L2 Not Available", "YTD")] = val[0] if len(val) > 0 else None
            out[(scope, kpi, "L2 Not Available", "MTD")] = val[1] if len(val) > 1 else None
    return out


# Card texts made up for the tests, including incomplete and repeated entries.
MARKERS = [
    "WW\n6MT\nYTD\n97%\nCMonth\n95%\nNA\n6MT\nYTD\n90%",
    "\nTitle\n\t\nLM\n6MT\nYTD\n93%\nCMonth\n87.7%\n\nLM\n6MT\nYTD\n97.4%\nSM\n6MT\nYTD\n98.5%*\nCMonth\n84.1\n",
    "\nTitle\n\t\nNo scorecard data available",
    "6MT\nYTD\n1\nCMonth\n2",
    "A\n6MT\nCMonth\n5\nYTD\n6\nB\n6MT\nYTD\n7\nCMonth",
    "",
]
OFFSETS = [
    ("OTIF by Region", "WW\nOTIF\n95.5\n97%\nNA\nOTIF\n81%\nNA\nEMEA\nOTIF\n92.9%\n89.8%\nAPAC\nOTIF\nNo Data\n91%"),
    ("Failure Modes APAC", "Materials\n\n83.7\n87.3\nCapacity\nOTIF\nTBD"),
    ("Something else", "WW\nx\n1\n2"),
]
PAYLOADS = [
    '{"NA:sif_controls": {"R": ["82.6%", "92.9%"]}, "WW:sif_controls": {"A B": ["1", "2"]}}',
    '{"EMEA:sif_incidents": ["No Data", "No Data"]}',
    "not json",
    '{"APAC:sif_reporting": {"X": ["1"]}}',
]


def _captures(spark):
    rows, cid = [], 1
    at = dt.datetime(2024, 11, 1)
    for text in MARKERS:
        rows.append((cid, at, "scorecard", f"k{cid}", "202410", None, "marker_card", "T", None, None, text))
        cid += 1
    for title, text in OFFSETS:
        rows.append((cid, at, "scorecard", "otif_delivery", "202410", None, "offset_card", title, None, None, text))
        cid += 1
    for text in PAYLOADS:
        rows.append((cid, at, "scorecard", f"p{cid}", "202410", None, "payload", "Safety", None, None, text))
        cid += 1
    return spark.createDataFrame(rows, SCHEMAS["scorecard_captures"])


def test_marker_cards_match_python(spark):
    got = {}
    for r in C.extract_marker_cards(C.latest_captures(_captures(spark))).collect():
        got.setdefault(r["kpi"], {}).setdefault(r["category"], {})[r["horizon"]] = r["raw"]
    for i, text in enumerate(MARKERS, start=1):
        want = {c: {"YTD": y, "MTD": m} for c, (y, m) in py_marker(text).items()}
        assert got.get(f"k{i}", {}) == want, text


def test_offset_cards_match_python(spark):
    got = {(r["scope"], r["category"], r["horizon"]): r["raw"]
           for r in C.extract_offset_cards(C.latest_captures(_captures(spark))).collect()}
    want = {}
    for title, text in OFFSETS:
        want.update(py_offset(title, text))
    assert got == want


def test_payloads_match_python(spark):
    got = {(r["scope"], r["kpi"], r["category"], r["horizon"]): r["raw"]
           for r in C.flatten_payloads(C.latest_captures(_captures(spark))).collect()}
    want = {}
    for text in PAYLOADS:
        want.update(py_payload(text))
    assert got == want


def test_latest_capture_wins_and_older_captures_change_nothing(spark):
    base = _captures(spark)
    older = base.withColumn("captured_at", F.col("captured_at") - F.expr("INTERVAL 1 DAY")).withColumn(
        "capture_id", F.col("capture_id") + 1000).withColumn("content", F.lit("WW\n6MT\nYTD\n1%\nCMonth\n2%"))
    a = sorted(tuple(r) for r in C.capture_scores(base).collect())
    b = sorted(tuple(r) for r in C.capture_scores(base.unionByName(older)).collect())
    assert a == b


def test_captured_table_matches_python(spark, small_dir):
    caps = read_table(spark, small_dir, "scorecard_captures")
    latest = C.latest_captures(caps).collect()
    want = {}
    for r in latest:
        if r["widget"] == "marker_card":
            for cat, (y, m) in py_marker(r["content"]).items():
                want[(r["source"], r["kpi"], r["period"], "", cat, "YTD")] = y
                want[(r["source"], r["kpi"], r["period"], "", cat, "MTD")] = m
        elif r["widget"] == "offset_card":
            for (scope, cat, h), v in py_offset(r["title"], r["content"]).items():
                want[(r["source"], r["kpi"], r["period"], scope, cat, h)] = v
        elif r["widget"] == "tile":
            want[(r["source"], r["kpi"], r["period"], r["scope"] or "", r["category"], r["horizon"])] = \
                r["content"].split("\n")[0]
    got = {tuple(r[k] for k in C.SCORE_KEY): r["raw"]
           for r in C.capture_scores(caps).filter(F.col("source").isNotNull()).collect()}
    got_flat = {k: v for k, v in got.items() if not k[1].startswith("sif_")}
    assert got_flat == want
    assert os.path.isdir(small_dir)


def test_all_widget_kinds_take_one_scan(spark, small_dir):
    for job in (scorecard.parse_scores, scorecard.compare_scores, scorecard.score_matrix):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation") == 1
