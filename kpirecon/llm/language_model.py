"""Scoring documents with a byte language model learned from the corpus.

The model is a context tree (``context_tree``) over the words of each text,
lower-cased and joined by single spaces, with a line break at the end. A
word-frequency score of the same words stands beside it as a plain base line.

Counts over the whole corpus and the scores of every text pass through packed
messages between chunks of documents and shards of n-grams and words:

1. Each chunk counts its distinct n-grams and words and sends them to shards.
2. Shards add up the counts. What is left is one entry for each distinct
   n-gram of the corpus; context trees are built over these, a group of
   preceding byte pairs at a time.
3. Shards answer every chunk with the code lengths and counts of what it sent.

Defined results: a null text is an empty one; it still has its end. A missing
document id counts as training text. Repeated rows are rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.llm.chunks import by_shard, chunk_of, count_chunks, ddl, look_up, spread, table, unpack
from kpirecon.llm.context_tree import DEPTH, GRAM, Top, Trees
from kpirecon.llm.storage import stored
from kpirecon.llm.words import Words, blocks, mix, split_words
from kpirecon.sources.tables import read_table

CHUNK_BYTES = 16_000_000
# The end of a text, counted among its words.
_END = np.uint64(0)

_ASKED = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("grams", pa.binary()), ("gram_counts", pa.binary()),
                    ("words", pa.binary()), ("word_counts", pa.binary())])
_SUMMED = pa.schema([("tree", pa.int32()), ("shard", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary()),
                     ("tokens", pa.int64()), ("vocabulary", pa.int64())])
_TOPS = pa.schema([("top", pa.binary())])
_MODEL = pa.schema([("shard", pa.int32()), ("grams", pa.binary()), ("scores", pa.binary())])
_ANSWERS = pa.schema([("chunk", pa.int32()), ("shard", pa.int32()), ("scores", pa.binary()), ("word_counts", pa.binary())])
_SCORED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


def _grams(words: Words, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the joined words, and the place of
    each document's first. Line breaks stand before a text."""
    size = words.end - words.start
    length = np.bincount(words.doc, size + 1, n_docs).astype(np.int64)
    empty = length == 0
    length += empty
    begin = np.cumsum(length + DEPTH) - length
    text = np.full(int((length + DEPTH).sum()), 0x20, np.uint8)
    text[spread(begin - DEPTH, np.full(n_docs, DEPTH))] = 0x0A
    text[begin + length - 1] = 0x0A
    if len(size):
        first = np.cumsum(size + 1) - size - 1
        base = first[np.minimum(words.bounds[:-1], len(first) - 1)]
        text[spread((begin - base)[words.doc] + first, size)] = words.data[spread(words.start, size)]
    grams = np.zeros(len(text) - DEPTH, np.uint64)
    for k in range(DEPTH - 1, -1, -1):
        grams = (grams << np.uint64(8)) | text[k : k + len(grams)]
    grams = (grams << np.uint64(8)) | text[DEPTH:]
    first = np.cumsum(length) - length
    return grams[spread(begin - DEPTH, length)], first


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of all parts and the sum of each one's counts."""
    every, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in parts)]), return_inverse=True)
    return every, np.bincount(at, np.concatenate([np.zeros(0, np.int64), *(c for _, c in parts)]), len(every)).astype(np.int64)


def _each_part(docs: pa.Table):
    """Blocks of a chunk; held-out documents and training documents apart."""
    for held in (False, True):
        part = docs.filter(pa.compute.equal(docs.column("held_out"), held))
        for block in blocks(part.to_batches()):
            yield held, block, split_words(block.column("text"), lower=True)


def _ask(docs: pa.Table, n: int) -> pa.Table:
    chunk = docs.column("chunk")[0].as_py()
    grams, words = [], []
    # Each block is reduced to its distinct values at once, so that a task never holds an n-gram for every byte.
    for held, block, split in _each_part(docs):
        for parts, values in ((grams, _grams(split, block.num_rows)[0]), (words, np.append(split.ids, np.full(block.num_rows, _END)))):
            distinct, counts = np.unique(values, return_counts=True)
            parts.append((distinct, counts * (not held)))
    grams, gram_counts = _tally(grams)
    words, word_counts = _tally(words)
    a, gram_parts = by_shard(mix(grams) % np.uint64(n), n, keep_empty=True)
    b, word_parts = by_shard(mix(words) % np.uint64(n), n, keep_empty=True)
    pack = lambda values, order, part: values[order[part[1] : part[2]]].tobytes()
    return table(_ASKED, (
        (g[0], chunk, pack(grams, a, g), pack(gram_counts.astype(np.uint32), a, g), pack(words, b, w), pack(word_counts.astype(np.uint32), b, w))
        for g, w in zip(gram_parts, word_parts) if g[2] > g[1] or w[2] > w[1]))


def _add_up(messages: pa.Table, keys: str, counts: str) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(unpack(messages, keys), return_inverse=True)
    return distinct, np.bincount(at, unpack(messages, counts, np.uint32), len(distinct)).astype(np.int64)


def _sum_counts(messages: pa.Table, n: int) -> pa.Table:
    shard = messages.column("shard")[0].as_py()
    grams, counts = _add_up(messages, "grams", "gram_counts")
    _, word_counts = _add_up(messages, "words", "word_counts")
    order, parts = by_shard(mix(grams >> np.uint64(8 * (DEPTH - 1))) % np.uint64(n), n)
    rows = [(k, shard, grams[order[a:b]].tobytes(), counts[order[a:b]].tobytes(), 0, 0) for k, a, b in parts]
    return table(_SUMMED, [*rows, (-1, shard, b"", b"", int(word_counts.sum()), int(np.count_nonzero(word_counts)))])


def _sum_top(summed: pa.Table) -> pa.Table:
    trees = Trees(unpack(summed, "grams"), unpack(summed, "counts", np.int64))
    return table(_TOPS, [(np.stack(trees.top).tobytes(),)])


def _add_tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = Top.empty()
    for batch in batches:
        for top in batch.column("top"):
            total += Top(*np.frombuffer(top.as_buffer(), float).reshape(3, 256, 256))
    yield pa.record_batch([pa.array([np.stack(total).tobytes()], pa.binary())], schema=_TOPS)


def _predict(summed: pa.Table, top: Top) -> pa.Table:
    grams = unpack(summed, "grams")
    scores = Trees(grams, unpack(summed, "counts", np.int64)).code_lengths(top).astype(np.float32)
    ends = np.cumsum([0, *(len(x) // 8 for x in summed.column("grams").to_pylist())])
    return table(_MODEL, ((k, grams[a:b].tobytes(), scores[a:b].tobytes()) for k, a, b in zip(summed.column("shard").to_pylist(), ends[:-1], ends[1:])))


def _answer(messages: pa.Table, model: pa.Table) -> pa.Table:
    shard = messages.column("shard")[0].as_py()
    grams, scores = unpack(model, "grams"), unpack(model, "scores", np.float32)
    order = np.argsort(grams)
    grams, scores = grams[order], scores[order]
    words, counts = _add_up(messages, "words", "word_counts")
    rows = []
    for chunk, asked, own in zip(*(messages.column(c).to_pylist() for c in ("chunk", "grams", "words"))):
        at, _ = look_up(np.frombuffer(asked, np.uint64), grams)
        place, _ = look_up(np.frombuffer(own, np.uint64), words)
        rows.append((chunk, shard, scores[at].tobytes(), counts[place].tobytes()))
    return table(_ANSWERS, rows)


def _places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order of first occurrence, and the place of every value among them."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


class _Block(NamedTuple):
    """What scoring needs of a block: its distinct n-grams and words, and the places of all others among them."""

    held: bool
    doc_id: pa.Array
    grams: np.ndarray
    gram_at: np.ndarray
    first: np.ndarray  # each document's first n-gram
    words: np.ndarray
    word_at: np.ndarray
    bounds: np.ndarray  # each document's words

    @classmethod
    def of(cls, held: bool, block: pa.RecordBatch, split: Words) -> _Block:
        own, first = _grams(split, block.num_rows)
        return cls(held, block.column("doc_id").cast(pa.int64()), *_places(own), first, *_places(split.ids), split.bounds)


def _score(docs: pa.Table, answers: pa.Table, n: int, tokens: int, vocabulary: int) -> pa.Table:
    if not docs.num_rows:
        return _SCORED.empty_table()
    answers = answers.sort_by("shard")
    parts = [_Block.of(*x) for x in _each_part(docs)]

    def known(distinct: np.ndarray, name: str, kind: type) -> np.ndarray:
        """What the shards say of each distinct value, in the order it was asked."""
        out = np.zeros(len(distinct), kind)
        out[by_shard(mix(distinct) % np.uint64(n), n)[0]] = unpack(answers, name, kind)
        return out

    grams = np.unique(np.concatenate([x.grams for x in parts]))
    scores = known(grams, "scores", np.float32).astype(np.float64)
    words = np.unique(np.concatenate([np.array([_END]), *(x.words for x in parts)]))
    counts = known(words, "word_counts", np.int64)
    chance = np.log10((counts + 0.5) / (tokens + 0.5 * (vocabulary + 1)))
    end = int(np.searchsorted(words, _END))
    out = []
    for x in parts:
        at = np.searchsorted(words, x.words)[x.word_at]
        rows, size = len(x.doc_id), np.diff(x.bounds)
        doc = np.repeat(np.arange(rows), size)
        out.append(pa.record_batch([
            x.doc_id,
            pa.array(np.full(rows, x.held)),
            pa.array(size + 1, pa.int64()),
            pa.array((np.bincount(doc, counts[at] > 0, rows) + (counts[end] > 0)).astype(np.int64)),
            pa.array(np.bincount(doc, chance[at], rows) + chance[end]),
            pa.array(np.add.reduceat(scores[np.searchsorted(grams, x.grams)][x.gram_at], x.first)),
        ], schema=_SCORED))
    return pa.Table.from_batches(out, _SCORED)


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts not held out.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``held_out``,
    ``n_tokens`` and ``n_known`` (words and one end, and those of them that
    training text holds), ``train_tokens``, ``base_score`` (word frequencies)
    and ``score`` (the byte model).
    """
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    n = count_chunks(texts, size=CHUNK_BYTES)
    docs = texts.select(chunk_of(F.coalesce("doc_id", F.xxhash64("text")), n).alias("chunk"), "doc_id", "text", "held_out").groupBy("chunk")
    asked = stored(docs.applyInArrow(lambda t: _ask(t, n), ddl(_ASKED))).groupBy("shard")
    summed = stored(asked.applyInArrow(lambda m: _sum_counts(m, n), ddl(_SUMMED)))
    tokens, vocabulary = summed.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    trees = summed.filter("tree >= 0").groupBy("tree")
    # One small table of fixed size from each group of trees. Every task adds up its own first.
    # They are stored in between, so that no task runs two Python workers at once.
    tops = stored(trees.applyInArrow(_sum_top, ddl(_TOPS)))
    whole = tops.mapInArrow(_add_tops, ddl(_TOPS)).repartition(1).mapInArrow(_add_tops, ddl(_TOPS)).first()
    top = Top(*np.frombuffer(whole.top).reshape(3, 256, 256))
    model = trees.applyInArrow(lambda s: _predict(s, top), ddl(_MODEL)).groupBy("shard")
    answers = asked.cogroup(model).applyInArrow(_answer, ddl(_ANSWERS)).groupBy("chunk")
    scored = docs.cogroup(answers).applyInArrow(lambda t, a: _score(t, a, n, tokens or 0, vocabulary or 0), ddl(_SCORED))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens or 0).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's score under a byte model learned from four fifths of
    the documents, beside a word-frequency score."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, base_dir, "documents"), held_out)
