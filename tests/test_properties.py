"""Properties over generated inputs: exact rounding for any counts, and every
readable score text matches itself."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kpirecon.functions.numbers import pct_half_even, pct_half_up
from kpirecon.operators.compare import align, compare_strict, compare_with_tolerance

KEY = ["kpi", "period", "scope", "category", "horizon"]

counts = st.lists(
    st.integers(min_value=1, max_value=10**12).flatmap(lambda n: st.tuples(st.integers(0, n), st.just(n))),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(counts)
def test_rates_round_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "h long, n long")
    rows = df.select("h", "n", pct_half_up(F.col("h"), F.col("n")).alias("up"),
                     pct_half_up(F.col("h"), F.col("n"), 2).alias("up2"),
                     pct_half_even(F.col("h"), F.col("n")).alias("even")).collect()
    for r in rows:
        exact = Decimal(100 * r["h"]) / Decimal(r["n"])
        assert r["up"] == (Decimal(100 * r["h"] * 10) / r["n"]).quantize(Decimal(1), ROUND_HALF_UP) / 10
        assert r["up2"] == (Decimal(100 * r["h"] * 100) / r["n"]).quantize(Decimal(1), ROUND_HALF_UP) / 100
        want_even = (Decimal(1000 * r["h"]) / r["n"]).quantize(Decimal(1), ROUND_HALF_EVEN) / 10
        assert r["even"] == float(want_even)
        assert abs(exact - Decimal(str(r["even"]))) <= Decimal("0.05")


score_texts = st.one_of(
    st.sampled_from(["TBD", "NA", "No Data", "N/A"]),
    st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False, allow_infinity=False).map(str),
    st.integers(-1000, 1000).map(lambda i: f"{i}%"),
    st.decimals(min_value=0, max_value=200, places=1, allow_nan=False, allow_infinity=False).map(lambda d: f"{d}%"),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(score_texts, min_size=1, max_size=30))
def test_valid_scores_match_themselves(spark, texts):
    rows = [("k", "p", "", f"c{i}", "YTD", t) for i, t in enumerate(texts)]
    side = spark.createDataFrame(rows, "kpi string, period string, scope string, category string, "
                                       "horizon string, raw string")
    aligned = align(side, side, KEY)
    assert {r["status"] for r in compare_with_tolerance(aligned, 0.0).collect()} == {"match"}
    assert {r["status"] for r in compare_strict(aligned).collect()} == {"match"}
