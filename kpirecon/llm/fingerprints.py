"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``SIZE`` smallest hashes of a text's distinct shingles.
Two fingerprints estimate the resemblance and containment of their texts, one
estimates how many distinct shingles its text has, and fingerprints of parts
merge into the fingerprint of the whole. As text, each hash is eight base64
characters.

Defined results: a null text is an empty one. A text of fewer words than a
shingle has is one shingle; a text without words has none and an empty
fingerprint. Two empty fingerprints are alike, an empty and another are not.
"""

from __future__ import annotations

import base64
import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.llm.chunks import count_chunks, ddl
from kpirecon.llm.words import SHINGLE_BITS, row_blocks, shingle_sets
from kpirecon.sources.tables import read_table

SIZE = 128
SHINGLE_WORDS = 5

_PRINTS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def sketches(texts: pa.Array, length: int = SHINGLE_WORDS, size: int = SIZE) -> list[np.ndarray]:
    """The smallest shingle hashes of each text, ascending."""
    out = []
    for block in row_blocks([pa.record_batch([texts], ["text"])]):
        shingles, count, _ = shingle_sets(block.column("text"), length)
        start = np.cumsum(count) - count
        out += [shingles[a : a + n] for a, n in zip(start.tolist(), np.minimum(count, size).tolist())]
    return out


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all shingles of both texts."""
    if not len(a) and not len(b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    # Of the sketch of the union, the hashes that both sketches hold.
    last = np.arange(1, len(both)) - np.cumsum(twice)
    n = min(size, len(both) - int(twice.sum()))
    return float(np.count_nonzero(twice & (last < n))) / n


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**SHINGLE_BITS / (float(a[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second holds."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size) / distinct_shingles(a, size))


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    rows = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, SHINGLE_BITS // 8)
    return np.pad(rows, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def merge_all(fingerprints: list[str]) -> str:
    """The fingerprint of several texts together."""
    return to_text(reduce(merge, map(from_text, fingerprints), np.zeros(0, np.uint64)))


def _edit(docs: pa.Table) -> pa.Table:
    """Fingerprints of a run of documents and of their edited texts. The row
    after the last is marked ``ahead``; it belongs to another run."""
    docs = docs.sort_by([("ahead", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
    n = docs.num_rows - sum(docs.column("ahead").to_pylist())
    texts = docs.column("text").to_pylist()[: n + 1]
    edited = []
    for own, after in zip(texts[:n], texts[1:]):
        half = len(own) // 2
        edited.append(own[: len(own) - half] + after[:half])
    prints, of_edited = sketches(pa.array(texts, pa.large_string())), sketches(pa.array(edited, pa.large_string()))
    return pa.table([
        docs.column("doc_id")[:n],
        pa.array([len(x) for x in texts[:n]], pa.int64()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        pa.array([to_text(x) for x in prints[:n]], pa.string()),
        pa.array([to_text(x) for x in of_edited], pa.string()),
        pa.array([resemblance(a, b) for a, b in zip(prints[:n], of_edited)], pa.float64()),
        pa.array([resemblance(a, b) for a, b in zip(prints[:n], prints[1:])], pa.float64()),
    ], schema=_PRINTS)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, the same text with its second half overwritten by
    the start of the next document, and compare them.

    Reads ``doc_id`` and ``text``. Documents are taken in the order of their ids
    (missing ids last, equal ids by their texts); the first follows the last.
    Runs of neighbouring documents are worked on side by side; each also gets
    the first document of the next run.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = count_chunks(texts)
    cuts = sorted(set(texts.approxQuantile("doc_id", [k / n for k in range(1, n)], 0.25 / n))) if n > 1 else []
    runs = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="run", handleInvalid="keep") if cuts else None
    placed = texts.withColumn("place", F.col("doc_id").cast("double"))
    placed = runs.transform(placed) if runs else placed.withColumn("run", F.lit(0.0))
    # One row for each run: its first document.
    first = sorted((r.run, r.doc_id) for r in placed.groupBy("run").agg(F.min("doc_id").alias("doc_id")).collect())
    if not first:
        return documents.sparkSession.createDataFrame([], ddl(_PRINTS))
    heads = documents.sparkSession.createDataFrame(
        [(doc_id, first[k - 1][0]) for k, (_, doc_id) in enumerate(first)], "head long, run_before double")
    both = placed.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head")), "left")
    own = F.struct(F.col("run").alias("run"), F.lit(False).alias("ahead"))
    before = F.struct(F.col("run_before").alias("run"), F.lit(True).alias("ahead"))
    dealt = both.select("doc_id", "text", F.explode(F.when(F.col("run_before").isNull(), F.array(own)).otherwise(F.array(own, before))).alias("to"))
    return dealt.select("to.run", "to.ahead", "doc_id", "text").groupBy("run").applyInArrow(_edit, ddl(_PRINTS))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to an edited copy of
    itself and to the next document."""
    return compare_with_edits(read_table(spark, base_dir, "documents"))
