"""Ranked lexical search: the best documents for every item of a query set.

Documents are vectors of term impacts, items vectors of term counts; both carry
the root of the term's weight, so their product is the score. Vectors are
ordered by length and read in buckets, longest first. An item needs a bucket
only if its own length times the longest vector there can reach the score it
already has (Cauchy-Schwarz). Inside a bucket the item's heaviest coordinates
bound the product of every vector; only vectors whose bound reaches the score are
scored, in whole numbers. First scores come from the longest vectors of all.
No document is left out that could be among the best.

Items are the set searched for: they travel to the tasks in parts of a bounded
size, one after the other if there are many. A document's vector holds only terms
of the items, since no other term can add to a score.

Terms are runs of letters, digits and non-ASCII characters with A-Z lower-cased.

Defined results: null and empty texts and items have no terms and are never
found. Repeated documents are found each; equal scores go by id, those without an
id last. Rows of the query set that share an id are one item with all their
distinct texts. Items without an id are one item, too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpirecon.llm.chunks import NO_ID, ddl, ids_of, look_up, spread
from kpirecon.llm.storage import stored
from kpirecon.llm.words import ALNUM, blocks, split_words
from kpirecon.sources.tables import read_table

BEST = 20
# Text of the query set sent to the tasks at once.
PART_BYTES = 8_000_000
BUCKET_ROWS = 2_000
TASK_ROWS = 20_000
# Vectors scored first, the longest ones or so many of them.
FIRST_ROWS = 10_000
# Share of an item's squared length that its heaviest coordinates hold.
HEAVY = 0.8

_NUMBERS = pa.list_(pa.int32())
_VECTORS = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", _NUMBERS), ("times", _NUMBERS)])
_VECTORS_DDL = "doc_id long, n_terms long, terms array<int>, times array<int>"
_MEASURED = pa.schema([("doc_id", pa.int64()), ("terms", _NUMBERS), ("impacts", _NUMBERS), ("length", pa.float64())])
_MEASURED_DDL = "doc_id long, terms array<int>, impacts array<int>, length double"
_FOUND = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


class Items(NamedTuple):
    """A part of the query set: term numbers and counts of each item, the heaviest first."""

    ids: list
    vocabulary: np.ndarray  # word ids, sorted; a term is a place in it
    bounds: np.ndarray  # terms of item i are bounds[i]:bounds[i + 1]
    terms: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        split = split_words(rows.column("text").combine_chunks(), ALNUM, lower=True)
        vocabulary, terms = np.unique(split.ids, return_inverse=True)
        pairs, times = np.unique(split.doc * max(1, len(vocabulary)) + terms, return_counts=True)
        item, terms = np.divmod(pairs, max(1, len(vocabulary)))
        return cls(rows.column("item_id").to_pylist(), vocabulary, np.searchsorted(item, np.arange(rows.num_rows + 1)), terms, times)


class Weighed(NamedTuple):
    """What scoring needs: items with term weights and what is known of their best scores."""

    weights: np.ndarray  # of every term of the vocabulary
    bounds: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    least: np.ndarray  # a score that each item's last place has at least


def _lists(values: np.ndarray, size: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(values, pa.int32()))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column one after the other, and the length of each list."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.diff(column.offsets.to_numpy())


def _vectors(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            split = split_words(block.column("text"), ALNUM, lower=True)
            term, known = look_up(split.ids, vocabulary)
            pairs, times = np.unique(split.doc[known] * max(1, len(vocabulary)) + term[known], return_counts=True)
            doc, term = np.divmod(pairs, max(1, len(vocabulary)))
            size = np.bincount(doc, minlength=block.num_rows)
            yield pa.record_batch([block.column("doc_id").cast(pa.int64()), pa.array(np.diff(split.bounds)), _lists(term, size), _lists(times, size)], schema=_VECTORS)

    return count


def _measure(weights: np.ndarray, n_docs: int, all_terms: int):
    """Impacts of a document's terms and the length of their vector."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, size = _flat(batch.column("terms"))
            times, _ = _flat(batch.column("times"))
            row = np.repeat(np.arange(batch.num_rows), size)
            share = 75 + 25 * batch.column("n_terms").to_numpy() * n_docs // all_terms
            impact = 1_000_000_000 * times // (1000 * times + 12 * share[row])
            length = np.sqrt(np.bincount(row, impact.astype(float) ** 2 * weights[term], batch.num_rows))
            yield pa.record_batch([batch.column("doc_id"), batch.column("terms"), _lists(impact, size), pa.array(length)], schema=_MEASURED)

    return measure


def _search(packed, best: int):
    """The ``best`` documents of each item among vectors that come longest first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Weighed(*packed.value)
        n = len(items.least)
        roots = np.sqrt(items.weights)
        own = items.times * roots[items.terms]
        item = np.repeat(np.arange(n), np.diff(items.bounds))
        order = np.lexsort((-own, item))  # heaviest coordinates first
        terms, times, own = items.terms[order], items.times[order], own[order]
        sums = np.concatenate([[0], np.cumsum(own**2)])
        whole = sums[items.bounds[1:]] - sums[items.bounds[:-1]]
        heavy = np.minimum(np.searchsorted(sums, sums[items.bounds[:-1]] + HEAVY * whole), items.bounds[1:])
        rest = np.sqrt(np.maximum(sums[items.bounds[1:]] - sums[heavy], 0))
        least, length = items.least.copy(), np.sqrt(whole)
        scores, docs = [np.zeros(0, np.int64)] * n, [np.zeros(0, np.int64)] * n

        for bucket in (b.slice(k, BUCKET_ROWS) for b in batches for k in range(0, b.num_rows, BUCKET_ROWS)):
            ids, longest = ids_of(bucket.column("doc_id")), bucket.column("length").to_numpy()
            # Rounding must not cost a document its place.
            reachable = np.flatnonzero(length * longest.max(initial=0) * (1 + 1e-9) >= np.maximum(least, 1))
            if not len(reachable):
                continue
            term, size = _flat(bucket.column("terms"))
            impact, _ = _flat(bucket.column("impacts"))
            by_term = np.argsort(term, kind="stable")
            row, impact, term = np.repeat(np.arange(len(ids)), size)[by_term], impact[by_term], term[by_term]
            value = impact * roots[term]
            first, last = np.searchsorted(term, terms), np.searchsorted(term, terms, "right")
            for k in reachable:
                a, b = items.bounds[k], items.bounds[k + 1]

                def holders(end: int) -> tuple[np.ndarray, np.ndarray]:
                    """Places of the item's terms up to ``end`` in the bucket, and which term each has."""
                    count = last[a:end] - first[a:end]
                    return spread(first[a:end], count), np.repeat(np.arange(a, end), count)

                at, which = holders(heavy[k])
                bound = np.bincount(row[at], value[at] * own[which], len(ids))
                left = np.maximum(longest**2 - np.bincount(row[at], value[at] ** 2, len(ids)), 0)
                # A little more than the bound: sums of squares are rounded.
                may = (bound + np.sqrt(left + 1e-9 * longest**2) * rest[k]) * (1 + 1e-9) >= max(least[k], 1)
                if not may.any():
                    continue
                at, which = holders(b)
                kept = may[row[at]]
                at, which = at[kept], which[kept]
                score = np.zeros(len(ids), np.int64)
                np.add.at(score, row[at], impact[at] * items.weights[terms[which]].astype(np.int64) * times[which])
                good = np.flatnonzero((score >= max(least[k], 1)))
                scores[k], docs[k] = np.concatenate([scores[k], score[good]]), np.concatenate([docs[k], ids[good]])
                top = np.lexsort((docs[k], -scores[k]))[:best]
                scores[k], docs[k] = scores[k][top], docs[k][top]
                if len(top) == best:
                    least[k] = max(least[k], scores[k][-1])
        found = np.repeat(np.arange(n), [len(x) for x in scores])
        doc = np.concatenate(docs) if n else np.zeros(0, np.int64)
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array(doc, mask=doc == NO_ID), pa.array(np.concatenate(scores) if n else doc)], schema=_FOUND)

    return search


def _ranked(found: DataFrame, best: int) -> DataFrame:
    """The ``best`` rows of each item with their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def _search_part(documents: DataFrame, items: Items, best: int) -> DataFrame:
    """``item`` (its place in the part), ``rank``, ``doc_id`` and ``score``."""
    spark = documents.sparkSession
    vectors = stored(documents.select("doc_id", "text").mapInArrow(_vectors(items.vocabulary), _VECTORS_DDL))
    n_docs, all_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row for each term of the part.
    holders = np.zeros(len(items.vocabulary), np.int64)
    counted = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[counted.column("term").to_numpy()] = counted.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in holders.tolist()], float)
    known = vectors.filter(F.size("terms") > 0)
    measured = stored(known.mapInArrow(_measure(weights, n_docs, all_terms), _MEASURED_DDL))

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        packed = spark.sparkContext.broadcast(tuple(Weighed(weights, items.bounds, items.terms, items.times, least)))
        return _ranked(rows.mapInArrow(_search(packed, best), ddl(_FOUND)), best)

    n_rows = measured.count()
    least = np.zeros(len(items.ids), np.int64)
    long = measured.agg(F.percentile_approx("length", max(0.0, 1 - FIRST_ROWS / max(n_rows, 1)))).first()[0]
    reached = search(measured.filter(F.col("length") >= F.lit(long)), least).filter(F.col("rank") == best).select("item", "score").toArrow()
    least[reached.column("item").to_numpy()] = reached.column("score").to_numpy()
    longest_first = [F.desc("length"), F.xxhash64("doc_id")]
    ordered = measured.repartitionByRange(-(-n_rows // TASK_ROWS) or 1, *longest_first).sortWithinPartitions(*longest_first)
    return search(ordered, least)


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST, part_bytes: int = PART_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents
    (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``)."""
    whole = items.filter(F.col("text").isNotNull()).groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    whole = stored(whole)
    total = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // part_bytes))
    found = None
    for part in range(n):
        own = Items.of(whole.filter(F.pmod(F.xxhash64("item_id"), F.lit(n)) == part).toArrow())
        names = documents.sparkSession.createDataFrame(list(enumerate(own.ids)), f"item int, item_id {dict(items.dtypes)['item_id']}")
        ranked = stored(_search_part(documents, own, best)).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def benchmark_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents closest to each benchmark item: where its text may come from."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark", ["item_id", "text"]))
