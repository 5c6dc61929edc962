"""Why a scorecard value differs from the recomputed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpirecon.functions.months import yyyymm
from kpirecon.functions.scores import score_kind, score_value
from kpirecon.operators.compare import compare_with_tolerance

KEY = ["kpi", "period", "scope", "category", "horizon"]


def _whole(raw: str) -> Column:
    return F.bround(score_value(F.col(raw)), 0)


def mismatch_causes(comparison: DataFrame) -> DataFrame:
    """Explain each mismatch of a reported number by a recomputed value that it
    equals: ``stale_month`` (the month before), ``other_horizon`` or
    ``other_category``; ``none`` if there is no such value. A mismatch has a row
    for every cause and category found.

    Equal values also round to the same whole number, so values are looked up
    by it and only candidates are compared, never all pairs of categories.
    """
    wrong = comparison.filter((F.col("status") == "mismatch") & (score_kind(F.col("reported_raw")) == "number"))
    month_before = yyyymm(F.add_months(F.to_date("period", "yyyyMM"), -1))
    other_horizon = F.when(F.col("horizon") == "YTD", "MTD").otherwise("YTD")
    places = [("stale_month", month_before, F.col("horizon")), ("other_horizon", F.col("period"), other_horizon),
              ("other_category", F.col("period"), F.col("horizon"))]
    wanted = wrong.select(
        *KEY, "reported_raw", _whole("reported_raw").alias("whole"),
        F.inline(F.array(*(F.struct(F.lit(c).alias("cause"), p.alias("found_period"), h.alias("found_horizon")) for c, p, h in places))),
    )
    values = comparison.filter(score_kind(F.col("source_raw")) == "number").select(
        "kpi", "scope", F.col("period").alias("found_period"), F.col("horizon").alias("found_horizon"),
        F.col("category").alias("found_category"), "source_raw", _whole("source_raw").alias("whole"),
    )
    pairs = wanted.join(values, ["kpi", "scope", "found_period", "found_horizon", "whole"]).filter(
        (F.col("cause") == "other_category") == (F.col("category") != F.col("found_category"))
    )
    judged = compare_with_tolerance(pairs.withColumns({"has_reported": F.lit(True), "has_source": F.lit(True)}), 0)
    found = judged.filter("status = 'match'").select(*KEY, "cause", "found_category", F.col("source_raw").alias("found_raw"))
    return wrong.join(found, KEY, "left").select(
        *KEY, F.coalesce("cause", F.lit("none")).alias("cause"),
        F.coalesce("found_category", F.lit("")).alias("found_category"), "found_raw", "reported_raw", "source_raw",
    )
