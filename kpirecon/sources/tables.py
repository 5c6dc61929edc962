"""Reading the source extracts.

Each extract is a Parquet table under one folder. Reads select only the
columns a job needs so Spark prunes the scan, and filters written against bare
columns reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
DT, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the extracts; streaming reads and CSV reads use them.
SCHEMAS: dict[str, T.StructType] = {
    "launches": _schema(
        ("launch_id", L), ("material_number", S), ("material_description", S), ("brand", S),
        ("pool", S), ("country_code", S), ("country_name", S), ("region", S),
        ("source_system", S), ("sku_count", I), ("approval_date", DT), ("dc_plan_date", DT),
        ("dc_actual_date", DT), ("sales_plan_date", DT), ("sales_actual_date", DT),
        ("dc_status", S), ("launch_status", S), ("g15", S), ("original_record", I),
        ("on_hold", S), ("plan_cancelled", S), ("delay_reason", S), ("comments", S),
        ("modified_at", TS), ("modified_by", S),
    ),
    "scorecard_captures": _schema(
        ("capture_id", L), ("captured_at", TS), ("source", S), ("kpi", S), ("period", S),
        ("scope", S), ("widget", S), ("title", S), ("category", S), ("horizon", S),
        ("content", S),
    ),
    "stockout_snapshots": _schema(
        ("snapshot_row_id", L), ("stockout_id", L), ("snapshot_month", S), ("region", S),
        ("country_code", S), ("brand", S), ("original_record", I), ("reporting_indicator", S),
        ("reason", S), ("driven_by", S), ("fiscal_year", S), ("fiscal_month", S),
        ("days_out", I),
    ),
    "brand_lookup": _schema(("line_no", I), ("brand", S), ("platform_code", S), ("platform", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one extract, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


class Extracts:
    """The extracts under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._tables: dict[str, DataFrame] = {}

    def __call__(self, name: str, *columns: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.base_dir, name)
        df = self._tables[name]
        return df.select(*columns) if columns else df
