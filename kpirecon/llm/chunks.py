"""Documents dealt into even chunks that exchange packed messages with shards.

Jobs that look up something for every word of every text would shuffle a row
per word. Here one task holds a chunk of a few megabytes of text and sends
each shard one row with all it has to say, packed as bytes. Chunks and shards
grow in number with the input, not in size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8_000_000
# A missing document id sorts after all others.
NO_ID = 2**63 - 1

_AS_SQL = {pa.int32(): "int", pa.int64(): "long", pa.float64(): "double", pa.bool_(): "boolean", pa.binary(): "binary",
           pa.string(): "string", pa.list_(pa.string()): "array<string>"}


def count_chunks(texts: DataFrame, text: str = "text", size: int = CHUNK_BYTES) -> int:
    """Chunks of about ``size`` bytes that the texts fill, one at least."""
    total = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(total / size))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, made longer until no column in ``taken`` has it."""
    used = {x.lower() for x in taken}
    while name.lower() in used:
        name += "_"
    return name


def chunk_of(doc_id: str | Column, n: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(n)).cast("int")


def ids_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Document ids as numbers, a missing id as ``NO_ID``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def unpack(messages: pa.Table, name: str, kind: type = np.uint64) -> np.ndarray:
    """The packed values of all messages, one after the other."""
    return np.frombuffer(b"".join(x for x in messages.column(name).to_pylist() if x), kind)


def sizes(messages: pa.Table, name: str, width: int = 8) -> np.ndarray:
    """How many values of ``width`` bytes each message holds."""
    return np.array([len(x or b"") // width for x in messages.column(name).to_pylist()], np.int64)


def by_shard(shard: np.ndarray, n: int, keep_empty: bool = False) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts the values of a shard side by side, and (shard, from, to) of each."""
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(n + 1))
    return order, [(k, a, b) for k, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())) if b > a or keep_empty]


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for size[0] places, then from start[1] on, and so forth."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs (a[i], b[i]), sorted."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted array ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def ddl(schema: pa.Schema) -> str:
    """The schema as Spark names it."""
    return ", ".join(f"{f.name} {_AS_SQL[f.type]}" for f in schema)


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
