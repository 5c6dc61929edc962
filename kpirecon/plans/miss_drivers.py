"""Which slices of the launches pull the worldwide on-time rate down.

A slice is all launches that share their values in one, two or all three of
brand, country and source system. Its excess is how many launches it missed
beyond what the worldwide rate of that month lets expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpirecon.functions.months import yyyymm
from kpirecon.session import bounded_broadcast

ATTRIBUTES = ["brand", "country_code", "source_system"]
MONTH = ["metric", "plan_month"]


def slice_counts(rows: DataFrame) -> DataFrame:
    """Launches and misses per metric, month and combination of all attributes
    (NULL reads as ''), over the rows that the worldwide rate counts."""
    counted = rows.filter(F.col("counted") & (F.col("original_record") == 1))
    values = [F.coalesce(a, F.lit("")).alias(a) for a in ATTRIBUTES]
    return counted.groupBy(*MONTH, *values).agg(
        F.sum("total").alias("total"), F.sum(F.col("total") - F.col("hits")).alias("misses")
    )


def miss_drivers(counts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` slices with the greatest excess above 0 per metric and month,
    from stored ``slice_counts``.

    Excess times the month's launches is a whole number, so slices are ranked
    exactly. Ties: fewer attributes first, then by their values.
    """
    sums = [F.sum(c).alias(c) for c in ("total", "misses")]
    month = counts.groupBy(*MONTH).agg(F.sum("total").alias("n"), F.sum("misses").alias("m"))
    used = sum((F.grouping(a).cast("int") for a in ATTRIBUTES), F.lit(0))
    slices = counts.groupingSets(
        [[*MONTH, *s] for s in (ATTRIBUTES, ATTRIBUTES[:2], ATTRIBUTES[::2], ATTRIBUTES[1:], *([a] for a in ATTRIBUTES))],
        *MONTH, *ATTRIBUTES,
    ).agg(*sums, used.alias("unused"))
    whole = "decimal(19,0)"
    scaled = F.col("misses").cast(whole) * F.col("n").cast(whole) - F.col("total").cast(whole) * F.col("m").cast(whole)
    driving = slices.join(bounded_broadcast(month), MONTH).withColumn("scaled", scaled).filter("scaled > 0")  # metrics x months
    order = [F.col("scaled").desc(), F.col("unused").desc(), *(F.col(a).asc_nulls_first() for a in ATTRIBUTES)]
    ranked = driving.withColumn("rank", F.row_number().over(Window.partitionBy(*MONTH).orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).select(
        F.concat("metric", F.lit("-WW")).alias("metric"), yyyymm(F.col("plan_month")).alias("fiscal_month"),
        "rank", *ATTRIBUTES, "total", "misses",
        F.round(F.col("scaled").cast("decimal(20,0)") / F.col("n").cast("decimal(16,0)"), 6).cast("decimal(18,6)").alias("excess"),
    )
