"""Structured Streaming with mergeable partial results.

Each micro-batch is reduced to a partial result that merges with any other
(the newest capture per widget, the distinct revisions per launch, the row
count per stock-out). Partials are kept in levels: when a level is full, its
partials and the new one become a single partial of the next level. So the
current result, a batch merge over all partials, reads few of them however many
batches came. The merge is order-free: arrival order and batch sizes do not
change the result.

A batch, the partials it replaces and its number are committed together. A stop
leaves all of it or nothing, and a batch replayed after its commit is skipped:
nothing is counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpirecon.sources.versions import VersionedTables

TABLE = "partials"
PER_LEVEL = 8  # partials that become one of the next level


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet tables in ``folder`` under a declared
    schema, optionally only those matching ``glob``. A table is one file or a
    folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, glob) if glob else folder)


def open_partials(spark: SparkSession, path: str, schema: T.StructType) -> VersionedTables:
    """The partials stored under ``path``."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return VersionedTables(spark, path, {TABLE: columns}, large_parts=True)


def add_partial(tables: VersionedTables, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame],
                per_level: int = PER_LEVEL) -> None:
    """Commit the partial of a batch, merged with every level that it fills."""
    last = -1 if tables.note is None else int(tables.note)
    if batch_id == last:  # stopped after the commit, before the stream recorded it
        return
    if batch_id < last:
        raise ValueError(f"batch {batch_id} comes after batch {last}: the stream's checkpoint is not the one these partials came from")
    level, merged = 0, []
    while len(full := _level(tables, level)) >= per_level - 1:
        merged += full
        level += 1
    if merged:
        rows = merge(tables.read(TABLE, merged).drop("part").unionByName(rows))
    used = _level(tables, level)
    part = next(name for i in range(per_level) if (name := f"{level}-{i}") not in used)
    tables.commit({TABLE: (rows.withColumn("part", F.lit(part)), [part, *merged])}, str(batch_id))


def _level(tables: VersionedTables, level: int) -> list[str]:
    return [part for _, part in tables.slots if part.startswith(f"{level}-")]


def run_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                 schema: T.StructType, out_path: str, checkpoint: str) -> DataFrame:
    """Process everything available now; returns the rows of all partials.
    ``partial`` reduces a batch to rows of ``schema``, ``merge`` reduces the
    rows of several partials to those of one."""
    tables = open_partials(stream.sparkSession, out_path, schema)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: add_partial(tables, partial(batch), batch_id, merge))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read(TABLE).drop("part")
