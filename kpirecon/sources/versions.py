"""Tables in parts, of which one commit replaces any number at once.

Every part has two folders. A commit writes new rows to those not in use and
then records all of them in one small file, which appears whole or not at all.
Readers follow the last record: a stop at any point leaves the old rows of every
part or the new ones, never a mix, and no more than two copies are ever stored.
One job at a time may write.
"""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RECORDS = "commit long, note string, name string, part string, slot int"
_RECORD_FIELDS = [x.split()[0] for x in _RECORDS.split(", ")]
_KEPT_RECORDS = 16  # readers need the last one; the others are there for those that began before it


class VersionedTables:
    """Tables of the given schemas under one folder, replaced together.

    One task writes each part, which suits many small ones. With
    ``large_parts`` every task writes the rows it holds."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str], large_parts: bool = False):
        self.spark, self.path, self.schemas, self.large_parts = spark, path, schemas, large_parts
        self.commit_number, self.note = 0, None
        self.slots: dict[tuple[str, str], int] = {}
        records = self._last_record()
        if records:
            self.commit_number, self.note = records[0]["commit"], records[0]["note"]
            self.slots = {(r["name"], r["part"]): r["slot"] for r in records if r["name"]}

    def _last_record(self) -> list:
        try:
            records = self.spark.read.schema(_RECORDS).option("ignoreMissingFiles", True).parquet(os.path.join(self.path, "records"))
            last = records.agg(F.max("commit")).first()[0]
            return records.filter(F.col("commit") == last).collect() if last else []
        except AnalysisException:  # nothing was ever committed
            return []

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """Rows of a table, or of some of its parts, with their ``part``."""
        schema = T.StructType.fromDDL(f"{self.schemas[name]}, part string, slot int")
        wanted = {p: s for (n, p), s in self.slots.items() if n == name and (parts is None or p in parts)}
        if not wanted:
            return self.spark.createDataFrame([], schema).drop("slot")
        root = os.path.join(self.path, name)
        folders = [os.path.join(root, f"part={p}", f"slot={s}") for p, s in wanted.items()]
        return self.spark.read.schema(schema).option("basePath", root).parquet(*folders).drop("slot")

    def commit(self, changes: dict[str, tuple[DataFrame, list[str]]], note: str) -> None:
        """Replace parts of tables: for each table its new rows (with ``part``)
        and the parts they stand for. A part without rows is dropped. ``note``
        says what has been applied."""
        slots = dict(self.slots)
        for name, (rows, parts) in changes.items():
            free = {p: 1 - slots.pop((name, p), 1) for p in parts}
            if free:
                filled = self._write(name, rows, free)
                slots |= {(name, p): free[p] for p in filled}
        self.commit_number += 1
        self.slots, self.note = slots, note
        records = [(self.commit_number, note, name, part, slot) for (name, part), slot in slots.items()] or [(self.commit_number, note, None, None, None)]
        place = os.path.join(self.path, "records", f"turn={self.commit_number % _KEPT_RECORDS}")
        # As one literal: no Python worker takes part, so a commit that only changes the note is quick.
        rows = F.from_json(F.lit(json.dumps([dict(zip(_RECORD_FIELDS, r)) for r in records])), f"array<struct<{_RECORDS}>>")
        self.spark.range(0, 1, 1, 1).select(F.inline(rows)).write.mode("overwrite").parquet(place)

    def _write(self, name: str, rows: DataFrame, free: dict[str, int]) -> list[str]:
        """Write rows to the free folders of their parts; returns the parts that have any."""
        slot = F.create_map(*[F.lit(x) for pair in free.items() for x in pair])[F.col("part")]
        columns = T.StructType.fromDDL(self.schemas[name]).names
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        placed = rows.select(*columns, "part", slot.alias("slot"))
        filled = Observation()
        (placed if self.large_parts else placed.repartition(n, "part")).observe(filled, F.collect_set("part").alias("parts")).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "slot").parquet(os.path.join(self.path, name))
        return filled.get["parts"]
