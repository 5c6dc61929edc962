"""Reading KPI inputs delivered outside the Parquet extracts: SQL databases
over JDBC, mapping files as CSV, and stored KPI queries with bound
parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from kpirecon.sources.sinks import NO_TEXT_NULL
from kpirecon.sources.tables import SCHEMAS


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or a SQL result over JDBC (warehouse, virtual layer or
    flat-file database; the driver jar must be on the classpath).

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one cursor; filters and column
    selections on the result are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    is_query = table_or_query.lstrip().lower().startswith("select")
    if is_query and partition_column is None:
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", f"({table_or_query}) q" if is_query else table_or_query)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned JDBC reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a mapping delivered as CSV with a header row under a declared
    schema (the brand mapping by default). Empty fields read as NULL, a
    quoted ``""`` as the empty string; spaces and case are kept; a
    malformed line fails the read."""
    return (
        spark.read.schema(schema or SCHEMAS["brand_lookup"])
        .option("header", True)
        .option("nullValue", NO_TEXT_NULL)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def period_query(spark: SparkSession, sql: str, params: dict[str, Column | object],
                 **frames: DataFrame) -> DataFrame:
    """Run a stored KPI query with its period bounds and id lists bound as
    named parameters (``:name``), never spliced into the text; ``{name}``
    table placeholders are filled with the given DataFrames."""
    return spark.sql(sql, args=params, **frames)
