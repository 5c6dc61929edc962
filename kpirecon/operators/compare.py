"""Aligning reported and recomputed scores and judging each pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpirecon.functions.scores import parsed_score


def align(reported: DataFrame, candidate: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of two score sets on ``keys``.

    Both inputs hold ``keys`` and ``raw``. The result has one row per key
    present on either side, with ``reported_raw``/``source_raw`` and flags
    saying which side had a row (a row may exist with a NULL raw).
    """
    r = reported.select(*keys, F.col("raw").alias("reported_raw"), F.lit(True).alias("has_reported"))
    c = candidate.select(*keys, F.col("raw").alias("source_raw"), F.lit(True).alias("has_source"))
    joined = r.join(c, on=keys, how="full_outer")
    return joined.withColumn("has_reported", F.coalesce("has_reported", F.lit(False))).withColumn(
        "has_source", F.coalesce("has_source", F.lit(False))
    )


def _pair_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("_r", parsed_score(F.col("reported_raw"))).withColumn(
        "_s", parsed_score(F.col("source_raw"))
    )


def _gate(then_numbers: Column) -> Column:
    r, s = F.col("_r"), F.col("_s")
    return (
        F.when(~F.col("has_reported"), F.lit("missing_reported"))
        .when(~F.col("has_source"), F.lit("missing_source"))
        .when((r["kind"] == "invalid") | (s["kind"] == "invalid"), F.lit("invalid"))
        .when(
            (r["kind"] == "sentinel") & (s["kind"] == "sentinel"),
            F.when(r["sentinel"] == s["sentinel"], F.lit("match")).otherwise(F.lit("mismatch")),
        )
        .when((r["kind"] == "sentinel") | (s["kind"] == "sentinel"), F.lit("mismatch"))
        .otherwise(then_numbers)
    )


def _aligned_values(df: DataFrame) -> tuple[Column, Column, Column]:
    """Precision alignment: when both texts carry a '.', keep both values;
    otherwise round both half-even to whole numbers."""
    r, s = F.col("_r"), F.col("_s")
    both_fraction = r["has_fraction"] & s["has_fraction"]
    rv = F.when(both_fraction, r["value"]).otherwise(F.bround(r["value"], 0).try_cast("decimal(38,6)"))
    sv = F.when(both_fraction, s["value"]).otherwise(F.bround(s["value"], 0).try_cast("decimal(38,6)"))
    return rv, sv, both_fraction


def compare_with_tolerance(aligned: DataFrame, tolerance: Column | float = 0.5) -> DataFrame:
    """Add ``delta`` and ``status`` to aligned pairs.

    Sentinels match only the same sentinel; a sentinel against a number is a
    mismatch; unreadable text is ``invalid``. Two numbers match when their
    aligned values differ by at most ``tolerance`` in exact decimals. A
    difference of 13 or more whole digits is a mismatch with a NULL ``delta``.
    """
    tol = tolerance if isinstance(tolerance, Column) else F.lit(tolerance)
    tol = tol.cast("decimal(18,6)")
    df = _pair_parts(aligned)
    rv, sv, _ = _aligned_values(df)
    both_numbers = (F.col("_r.kind") == "number") & (F.col("_s.kind") == "number")
    difference = F.try_subtract(rv, sv).try_cast("decimal(18,6)")
    delta = F.when(F.col("has_reported") & F.col("has_source") & both_numbers, difference)
    status = _gate(F.when(F.abs(difference) <= tol, F.lit("match")).otherwise(F.lit("mismatch")))
    return df.withColumn("delta", delta).withColumn("status", status).drop("_r", "_s")


def compare_strict(aligned: DataFrame) -> DataFrame:
    """Add ``status`` judged by text: two numbers that both carry a '.' match
    only when their texts before the first '%' are identical; otherwise their
    half-even whole-number roundings must be equal."""
    df = _pair_parts(aligned)
    rv, sv, both_fraction = _aligned_values(df)
    same_text = F.substring_index("reported_raw", "%", 1) == F.substring_index("source_raw", "%", 1)
    numbers = F.when(
        both_fraction,
        F.when(same_text, F.lit("match")).otherwise(F.lit("mismatch")),
    ).when(rv == sv, F.lit("match")).otherwise(F.lit("mismatch"))
    return df.withColumn("status", _gate(numbers)).drop("_r", "_s")


def category_drift(expected: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Missing: expected categories not seen; new: seen categories not
    expected. Both inputs hold ``keys`` plus ``category``; the comparison is
    exact and case-sensitive."""
    e = expected.select(*keys, "category").distinct()
    s = seen.select(*keys, "category").distinct()
    missing = e.join(s, on=keys + ["category"], how="left_anti").withColumn("drift", F.lit("missing"))
    new = s.join(e, on=keys + ["category"], how="left_anti").withColumn("drift", F.lit("new"))
    return missing.unionByName(new)


def verdicts(comparison: DataFrame, allowed: int = 0, key: str = "kpi") -> DataFrame:
    """Failures per KPI, whether each exceeds ``allowed``, and whether any
    does. The per-KPI summary holds one row per KPI, so the run-wide flag is
    a join against its one-row aggregate."""
    per_kpi = comparison.groupBy(key).agg(
        F.count_if(F.col("status") != "match").alias("failures")
    ).withColumn("flagged", F.col("failures") > F.lit(allowed))
    run = per_kpi.agg(F.coalesce(F.bool_or("flagged"), F.lit(False)).alias("run_flagged")).withColumn(
        "_one", F.lit(1)
    )
    return (
        per_kpi.withColumn("_one", F.lit(1))
        .join(F.broadcast(run), on="_one", how="inner")
        .drop("_one")
    )
