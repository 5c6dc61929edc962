"""Streaming jobs: current score rows from widget captures, current launch
revisions, and running stock-out counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpirecon.operators.captures import capture_scores, latest_captures
from kpirecon.operators.revisions import latest_per_key
from kpirecon.plans.supply import qualifying_stockouts
from kpirecon.session import work_path
from kpirecon.sources.tables import SCHEMAS
from kpirecon.streaming.partials import file_stream, run_partials

LAUNCH_STREAM_COLUMNS = ["launch_id", "modified_at", "brand", "dc_plan_date", "sales_plan_date",
                         "dc_status", "launch_status"]


def _paths(spark: SparkSession, job: str, base_dir: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or work_path(spark, job, base_dir)
    return os.path.join(root, "partials"), os.path.join(root, "checkpoint")


def capture_stream_scores(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          glob: str | None = "scorecard_captures*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep canonical score rows current as widget captures arrive.

    Each batch keeps only its newest capture per widget; the result re-picks
    the newest per widget over all batches and parses it, so an older
    capture arriving late never displaces a newer one.
    """
    schema = SCHEMAS["scorecard_captures"]
    partials, checkpoint = _paths(spark, "capture_stream", source_dir, out_dir)
    stream = file_stream(spark, source_dir, schema, glob, max_files_per_trigger)
    return capture_scores(run_partials(stream, latest_captures, latest_captures, schema, partials, checkpoint))


def launch_revision_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           glob: str | None = "launches*.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the current revision of each launch record from a stream of
    export rows, with the number of distinct revisions seen."""
    schema = SCHEMAS["launches"]
    partials, checkpoint = _paths(spark, "launch_stream", source_dir, out_dir)
    stream = file_stream(spark, source_dir, schema, glob, max_files_per_trigger)

    def distinct_revisions(batch: DataFrame) -> DataFrame:
        return batch.select(*LAUNCH_STREAM_COLUMNS).dropDuplicates(["launch_id", "modified_at"])

    part_schema = T.StructType([schema[c] for c in LAUNCH_STREAM_COLUMNS])
    revisions = run_partials(stream, distinct_revisions, distinct_revisions, part_schema, partials, checkpoint)
    counts = revisions.groupBy("launch_id").agg(F.count_distinct("modified_at").alias("revisions"))
    latest = latest_per_key(revisions, ["launch_id"], [F.col("modified_at").desc()])
    return latest.join(counts, on="launch_id", how="inner").select(*LAUNCH_STREAM_COLUMNS, "revisions")


def stockout_snapshot_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             glob: str | None = "stockout_snapshots*.parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of qualifying stock-outs per snapshot month and region
    label (region upper-cased, ``UNKNOWN`` when NULL): qualifying rows and
    distinct stock-out ids."""
    schema = SCHEMAS["stockout_snapshots"]
    partials, checkpoint = _paths(spark, "stockout_stream", source_dir, out_dir)
    stream = file_stream(spark, source_dir, schema, glob, max_files_per_trigger)

    def per_stockout(batch: DataFrame) -> DataFrame:
        q = batch.filter(qualifying_stockouts(batch)).select(
            "snapshot_month",
            F.coalesce(F.upper("region"), F.lit("UNKNOWN")).alias("region"),
            "stockout_id",
        )
        return q.groupBy("snapshot_month", "region", "stockout_id").agg(F.count(F.lit(1)).alias("rows"))

    def merged(parts: DataFrame) -> DataFrame:
        return parts.groupBy("snapshot_month", "region", "stockout_id").agg(F.sum("rows").alias("rows"))

    part_schema = T.StructType([
        T.StructField("snapshot_month", T.StringType()), T.StructField("region", T.StringType()),
        T.StructField("stockout_id", T.LongType()), T.StructField("rows", T.LongType()),
    ])
    parts = run_partials(stream, per_stockout, merged, part_schema, partials, checkpoint)
    return parts.groupBy("snapshot_month", "region").agg(
        F.sum("rows").alias("rows"), F.count_distinct("stockout_id").alias("stockouts")
    )
