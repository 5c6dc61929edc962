"""A current-state table: one row per key, the newest version winning.

The table is partitioned into hash buckets of the key. A merge rewrites only
the buckets the incoming rows touch (copy-on-write per bucket): it reads
those buckets, keeps the newest row per key across old and new rows,
checkpoints the result to the shared folder and replaces the buckets. Whole
rows are shuffled once, by bucket; the same tasks pick the newest and write them.
The merge is idempotent and order-free, so rerunning it after a stop, or loading
the input in other batches, gives the same table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from kpirecon.operators.revisions import latest_per_key
from kpirecon.session import bounded_broadcast, reliable_checkpoint
from kpirecon.sources.sinks import completed, mark_completed, write_partitions

BUCKET = "bucket"
SLICE = "bucket_slice"

# Rows that one task of a merge should hold; larger buckets are cut into slices.
TASK_ROWS = 500_000
# Keys with a large share of the rows are few; of more than these, none has one.
MOST_BUSY_KEYS = 1_000


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored state with its bucket column, or None before the first merge."""
    full = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType())])
    try:
        df = spark.read.schema(full).parquet(path)
        df.limit(1).collect()
    except AnalysisException:
        return None
    return df


def _count_rows(rows: DataFrame, key: str) -> tuple[int, list]:
    """How many rows there are, and the keys that would fill much of a task."""
    busy = F.collect_list(F.when(F.col("count") > TASK_ROWS // 10, F.struct("count", key)))
    found = rows.groupBy(key).count().agg(F.sum("count"), F.slice(F.sort_array(busy, asc=False), 1, MOST_BUSY_KEYS)).first()
    return found[0] or 0, [k for _, k in found[1]]


def _by_bucket(rows: DataFrame, key: str, order: list[Column], buckets: int) -> DataFrame:
    """``rows`` shuffled by bucket and slice. Of busy keys only the newest row is sent."""
    n_rows, busy = _count_rows(rows, key)
    if busy:
        is_busy = F.when(F.col(key).isNull(), F.lit(None in busy)).otherwise(F.col(key).isin([k for k in busy if k is not None]))
        rows = rows.filter(~is_busy).unionByName(latest_per_key(rows.filter(is_busy), [key], order))
    slices = max(1, math.ceil(n_rows / (buckets * TASK_ROWS)))
    n = slices * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(SLICE, F.pmod(F.hash(key), F.lit(slices))).repartition(n, BUCKET, SLICE)


def merge_latest(spark: SparkSession, incoming: DataFrame, path: str, key: str, order: list[Column],
                 buckets: int = 64) -> None:
    """Merge ``incoming`` into the state table at ``path``, keeping per
    ``key`` the row that sorts first by ``order``. ``buckets`` counts for a new
    table; later merges use the number recorded with it."""
    known = completed(spark, path)
    if known:
        buckets = int(min(known, key=int))
    else:
        mark_completed(spark, path, [str(buckets)])
    rows = incoming.withColumn(BUCKET, bucket_of(F.col(key), buckets))
    state = read_state(spark, path, incoming.schema)
    if state is not None:
        touched = bounded_broadcast(rows.select(BUCKET).distinct())  # at most `buckets` rows
        rows = state.join(touched, on=BUCKET, how="left_semi").unionByName(rows)
    newest = latest_per_key(_by_bucket(rows, key, order, buckets), [BUCKET, SLICE, key], order)
    write_partitions(reliable_checkpoint(newest.drop(SLICE)), path, [BUCKET], placed=True)


def current_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    state = read_state(spark, path, schema)
    if state is None:
        return spark.createDataFrame([], schema)
    return state.drop(BUCKET)
