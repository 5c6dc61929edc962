"""Writing results: partitioned tables, per-period replacement and CSV reports.

Overwriting a Parquet partition is not transactional: a stop during a write
can leave a partition half written. Every writer here is idempotent instead,
so rerunning the same job restores the intended content.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Null marker for CSV reads: NUL never occurs in the text fields, so only an
# unquoted empty field (which the reader maps to NULL itself) reads as NULL.
NO_TEXT_NULL = "\u0000"


def write_partitions(df: DataFrame, path: str, partition_cols: list[str],
                     max_records_per_file: int = 5_000_000, covered: DataFrame | None = None,
                     placed: bool = False) -> None:
    """Replace the partitions ``df`` holds rows for, and clear those of
    ``covered`` (distinct partition values) it has none for; other partitions
    of the table stay as they are (dynamic partition overwrite).

    Rows are hash-partitioned by the partition columns into the session's
    shuffle-partition count, so each table partition is written by one task
    and the tasks write disjoint partitions in parallel (an adaptive
    rebalance would coalesce small tables into a single writing task).
    The tables written here have one partition per KPI and period or per
    uniform hash bucket; a large partition is still cut into files of at
    most ``max_records_per_file`` rows. With ``placed``, the rows were
    partitioned so before and are written by the tasks that hold them.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        (df if placed else df.repartition(n, *partition_cols)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    if covered is not None:
        empty = df.drop(*partition_cols).limit(0)
        for row in covered.join(df.select(*partition_cols), partition_cols, "left_anti").collect():
            empty.write.mode("overwrite").parquet(os.path.join(path, *(f"{c}={row[c]}" for c in partition_cols)))


def completed(spark: SparkSession, path: str) -> set[str]:
    """Values recorded by ``mark_completed`` for the table at ``path``."""
    try:
        return {r["value"] for r in spark.read.schema("value string").parquet(f"{path}-completed").collect()}
    except AnalysisException:
        return set()


def mark_completed(spark: SparkSession, path: str, values: list[str]) -> None:
    """Record, after all their rows are written, that ``values`` (periods) of
    the table at ``path`` are complete. A run that stops before leaves no
    record, so the next one writes them again."""
    if values:
        spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.mode("append").parquet(f"{path}-completed")


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one partition ``column=value`` with ``df`` (which must not hold
    the partition column). An empty ``df`` clears the partition, which a
    dynamic overwrite would not do."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"{column}={value}"))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with a declared schema, so partition values
    such as ``202410`` stay strings instead of being inferred as numbers."""
    return spark.read.schema(schema).parquet(path)


def write_report_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Write a report folder as CSV with one upper-case header row per file,
    replacing the folder. NULLs become empty fields."""
    upper = df.toDF(*[c.upper() for c in df.columns])
    (
        upper.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", timestamp_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType,
                    timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read a CSV report folder back with its header and a declared schema.
    An unquoted empty field reads as NULL and a quoted ``""`` as the empty
    string, so NULL and '' survive the round trip."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", NO_TEXT_NULL)
        .option("timestampFormat", timestamp_format)
        .option("enforceSchema", False)
        .csv(path)
    )
