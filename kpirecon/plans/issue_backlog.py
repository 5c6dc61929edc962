"""Quality issues per brand over time: opened, and still active at month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpirecon.functions.months import period_start, yyyymm
from kpirecon.functions.text import upper_trim

ENDED = ["CLOSED", "CANCELLED"]


def monthly_changes(issues: DataFrame) -> DataFrame:
    """Per brand and month, the issues first opened in it and by how many the
    number of active issues changed. An issue is a brand and an issue id.

    Each issue is cut to its newest row a month (greatest opened_date, then
    record_id) before its months are set in order, so an issue with many rows
    stays small.
    """
    key = ["brand", "issue_id"]
    facts = issues.filter(F.col("issue_id").isNotNull() & F.col("opened_date").isNotNull()).select(
        upper_trim(F.col("brand")).alias("brand"), "issue_id", F.trunc("opened_date", "MM").alias("month"),
        F.struct("opened_date", "record_id").alias("age"),
        F.coalesce(~upper_trim(F.col("issue_status")).isin(*ENDED), F.lit(True)).cast("int").alias("active"),
    )
    newest = facts.groupBy(*key, "month").agg(F.max_by("active", "age").alias("active"))
    before = F.lag("active").over(Window.partitionBy(*key).orderBy("month"))
    changes = newest.select("brand", "month", before.isNull().cast("int").alias("opened"),
                            (F.col("active") - F.coalesce(before, F.lit(0))).alias("change"))
    return changes.groupBy("brand", "month").agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"))


def issue_backlog(issues: DataFrame, periods: list[str]) -> DataFrame:
    """One row for each of ``periods`` and brand with an issue opened by the
    period's end: issues opened in the month, opened in the year so far and
    active at the month's end. Later rows never change an earlier period."""
    months = sorted({period_start(p) for p in periods})
    changes = monthly_changes(issues).withColumn("asked", F.lit(False))
    asked = F.explode(F.array(*map(F.lit, months)).cast("array<date>"))
    spine = changes.select("brand").distinct().select(
        "brand", asked.alias("month"), F.lit(0).alias("opened"), F.lit(0).alias("change"), F.lit(True).alias("asked"))
    merged = changes.unionByName(spine).groupBy("brand", "month").agg(
        F.sum("opened").alias("opened"), F.sum("change").alias("change"), F.bool_or("asked").alias("asked"))
    so_far = Window.partitionBy("brand").orderBy("month")
    in_year = Window.partitionBy("brand", F.year("month")).orderBy("month")
    return merged.select(
        yyyymm(F.col("month")).alias("period"), "brand", "opened", F.sum("opened").over(in_year).alias("opened_ytd"),
        F.sum("change").over(so_far).alias("active"), "asked", F.sum("opened").over(so_far).alias("known"),
    ).filter("asked AND known > 0").drop("asked", "known")
