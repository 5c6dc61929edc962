"""Mixing sources to target weights by balanced sampling.

Every source gets a share of all words by its weight, but no more than
``MOST_REPEATS`` times its own. A document is then taken a whole number of
times, plus once more with a probability. The cube method settles these
probabilities: it moves the probabilities of many documents at a time along
a direction that changes neither the expected number of documents nor the
expected number of words, until one of them is 0 or 1. The largest document
moves most, so that small ones stay open to the end.

Blocks of a source are settled side by side. Each leaves two documents open at
most; those of a source meet in a second, small flight, and the last two are
settled by the choice that comes nearest to the expected words and documents.

Defined results: a document without text has size 0. A missing source is a
source of its own, the last in order. Rows that repeat a document id are
separate documents. Reruns give the same mix.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpirecon.llm.chunks import ddl
from kpirecon.llm.storage import stored
from kpirecon.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
_BLOCK_DOCUMENTS = 2000
_SETTLED = 1e-9
# Documents that move together, about.
_TOGETHER = 500

_UNITS = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("size", pa.int64()), ("block", pa.int64()), ("share", pa.float64()), ("row", pa.int64())])


def count_words(text: str | Column) -> Column:
    """Words between white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that the mix should take from each source.

    Sources in order of their names weigh ``weights``, repeating. All targets
    are ``level * weight`` or, if that is less, ``most`` times the source's
    words; the level is where they add up to the words of all sources.
    """
    by_name = F.col("source").asc_nulls_last()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(by_name)) - 1) % len(weights) + 1)
    limit = most * F.col("source_size")
    in_turn = Window.orderBy(limit / F.col("weight"), by_name)
    full = F.coalesce(F.sum(limit).over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(in_turn.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    # With the sources before it full, each source implies a level; the highest holds.
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "n_docs", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _direction(size: np.ndarray) -> np.ndarray:
    """A move of three or more shares that changes neither their sum nor the
    words: the first by 1 and the others by as little as possible."""
    move = np.zeros(len(size))
    first, others = size[0], size[1:]
    apart = others - others.mean()
    spread = apart @ apart
    if spread:
        move[0], move[1:] = 1, -1 / len(others) - (first - others.mean()) / spread * apart
    elif first == others[0]:
        move[0], move[1:] = 1, -1 / len(others)
    else:  # Nothing makes up for the first; the others are equal.
        move[1], move[2:] = 1, -1 / (len(others) - 1)
    return move


def fly(size: list[int], share: list[float], chance: random.Random) -> list[float]:
    """Settle the shares of documents, given from the largest to the smallest;
    two at most stay between 0 and 1."""
    sizes, shares = np.array(size, float), np.array(share, float)
    open_ = np.flatnonzero((shares > _SETTLED) & (shares < 1 - _SETTLED))
    while len(open_) > 2:
        some = open_[:: 1 + len(open_) // _TOGETHER]
        move, own = _direction(sizes[some]), shares[some]
        moved = np.abs(move) > _SETTLED**2
        some, move, own = some[moved], move[moved], own[moved]
        up, down = (1 - own) / np.abs(move), own / np.abs(move)
        ahead, back = np.where(move > 0, up, down).min(), np.where(move > 0, down, up).min()
        own += (ahead if chance.random() * (ahead + back) < back else -back) * move
        own[own <= _SETTLED], own[own >= 1 - _SETTLED] = 0, 1
        shares[some] = own
        open_ = open_[(shares[open_] > 0) & (shares[open_] < 1)]
    return [float(round(x)) if not _SETTLED < x < 1 - _SETTLED else x for x in shares.tolist()]


def land(size: list[int], share: list[float]) -> list[float]:
    """Settle the few open shares so that the words and the documents taken come
    nearest to those expected. Words count in lengths of the largest open document."""
    share = list(share)
    open_ = [k for k, x in enumerate(share) if 0 < x < 1]
    longest = max([1, *(size[k] for k in open_)])

    def miss(choice: tuple[float, ...]) -> float:
        more = [x - share[k] for x, k in zip(choice, open_)]
        return abs(sum(more)) + abs(sum(x * size[k] for x, k in zip(more, open_))) / longest

    for k, x in zip(open_, min(itertools.product((0.0, 1.0), repeat=len(open_)), key=miss)):
        share[k] = x
    return share


def _settle_block(units: pa.Table) -> pa.Table:
    """Settle a block of a source but for two documents at most."""
    units = units.sort_by([("size", "descending"), ("doc_id", "ascending"), ("row", "ascending")])
    size, share = units.column("size").to_pylist(), units.column("share").to_pylist()
    return _with_shares(units, fly(size, share, random.Random(f"{units.column('source')[0]} {units.column('block')[0]}")))


def _settle_rest(units: pa.Table) -> pa.Table:
    """Settle what the blocks of a source left open."""
    units = units.sort_by([("size", "descending"), ("doc_id", "ascending"), ("row", "ascending")])
    size, share = units.column("size").to_pylist(), units.column("share").to_pylist()
    return _with_shares(units, land(size, fly(size, share, random.Random(f"{units.column('source')[0]}"))))


def _with_shares(units: pa.Table, share: list[float]) -> pa.Table:
    return units.set_column(units.column_names.index("share"), "share", pa.array(share, pa.float64())).select(_UNITS.names).cast(_UNITS)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, key: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text``. Returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (both of the source) and ``copies``.
    ``key`` names a column of whole numbers, one for each row, to return as well.
    """
    row = (F.col(key) if key else F.monotonically_increasing_id()).cast("long")
    # Blocks are dealt by what names a row, so that neither missing nor repeated ids fill one.
    named = F.xxhash64(key) if key else F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    sizes = stored(documents.select(
        "doc_id", F.col("source").cast("string").alias("source"), count_words("text").alias("size"), row.alias("row"), named.alias("named")))
    targets = stored(source_targets(sizes, weights, most)).withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    same = F.col("source").eqNullSafe(F.col("name"))
    block = F.pmod(F.coalesce("named", "row"), F.ceil(F.col("n_docs") / _BLOCK_DOCUMENTS))
    units = sizes.join(targets, same).select("doc_id", "source", "size", block.cast("long").alias("block"), (rate - F.floor(rate)).alias("share"), "row")
    first = stored(units.groupBy("source", "block").applyInArrow(_settle_block, ddl(_UNITS)))
    is_open = (F.col("share") > 0) & (F.col("share") < 1)
    # Blocks leave two documents each. These make up new blocks until one task can take a source's rest.
    n_blocks = math.ceil((targets.agg(F.max("n_docs")).first()[0] or 0) / _BLOCK_DOCUMENTS)
    settled = first.filter(~is_open)
    while 2 * n_blocks > _BLOCK_DOCUMENTS:
        n_blocks = math.ceil(2 * n_blocks / _BLOCK_DOCUMENTS)
        again = first.filter(is_open).withColumn("block", F.col("block") % n_blocks)
        first = stored(again.groupBy("source", "block").applyInArrow(_settle_block, ddl(_UNITS)))
        settled = settled.union(first.filter(~is_open))
    rest = first.filter(is_open).groupBy("source").applyInArrow(_settle_rest, ddl(_UNITS))
    return settled.union(rest).join(targets, same).select(
        "doc_id", "source", "size", "source_size", "target", (F.floor(rate) + F.col("share")).cast("long").alias("copies"), *([F.col("row").alias(key)] if key else []))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the words that the mix takes of it, repeats counted."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
