"""Picking the newest row per key (current revisions, latest captures)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per ``keys`` (NULLs equal), the row that sorts first by ``order``.

    ``row_number() ... = 1`` lets Spark cut each group to its first row inside
    every map task before the shuffle (window group limit), so only one row
    per key and task crosses the network even when a key is hot.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_revisions(launches: DataFrame) -> DataFrame:
    """One row per launch record: the revision with the greatest
    ``modified_at``. Rows equal in launch_id and modified_at are exact copies,
    so any of them stands for all."""
    return latest_per_key(launches, ["launch_id"], [F.col("modified_at").desc()])
