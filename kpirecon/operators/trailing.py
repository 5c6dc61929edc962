"""Values of earlier calendar months beside each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpirecon.functions.months import month_index


def trailing_months(
    df: DataFrame,
    keys: list[str],
    month_col: str,
    value_col: str,
    n: int = 5,
    fill: Column | None = None,
    prefix: str = "prev",
) -> DataFrame:
    """Add ``prev1..prevN``: the value of the same keys exactly k calendar
    months earlier, or ``fill`` when that month has no row. A row whose value
    is NULL gives NULL.

    A range frame on a month index reaches the exact month, so a gap yields
    the fill value instead of an older month's value (a row-based lag would
    not). All N frames share one partitioning and sort: one shuffle, no joins.
    """
    fill = F.lit(0) if fill is None else fill
    idx = month_index(F.to_date(F.col(month_col), "yyyyMM"))
    out = df.withColumn("_midx", idx)
    w = Window.partitionBy(*keys).orderBy("_midx")
    value_type = dict(df.dtypes)[value_col]
    for k in range(1, n + 1):
        earlier = F.max(F.struct(value_col)).over(w.rangeBetween(-k, -k))
        out = out.withColumn(f"{prefix}{k}", F.when(earlier.isNull(), fill.cast(value_type)).otherwise(earlier[value_col]))
    return out.drop("_midx")
