"""Finding benchmark items in training texts with suffix arrays.

Every block of training text gets a suffix array of its words. All suffixes of
the benchmark items are searched in it at once by bisection, one more word at a
time, until no training text goes on like the item. That gives the longest
verbatim match of each suffix and, on the way, all places that hold a whole
window of an item.

The benchmark is the set searched for. It travels to the tasks in parts of a
bounded size, one after the other if it is large; training texts never leave
the task that reads them.

Words are runs of letters and digits with A-Z lower-cased. A window is
``length`` consecutive words of an item; a shorter item is one window.

Defined results: null and empty texts and items have no words, match nothing
and stay. An item without an id marks words but is not counted or named. Items
that share an id count once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.llm.chunks import look_up, spread
from kpirecon.llm.words import ALNUM, blocks, split_words
from kpirecon.sources.tables import read_table

WINDOW = 10
# Benchmark text sent to the tasks at once.
PART_BYTES = 32_000_000
_BLOCK_BYTES = 4_000_000

_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hits", pa.binary()), ("items", pa.list_(pa.string())), ("longest", pa.int64())])
_FOUND_DDL = "n_words long, n_hit long, hits binary, items array<string>, longest long"


class Benchmark(NamedTuple):
    """Words of benchmark items as numbers into a sorted vocabulary."""

    vocabulary: np.ndarray
    words: np.ndarray  # numbers from 1, items one after the other
    left: np.ndarray  # words from each place to the end of its item
    item: np.ndarray  # item of each place
    is_window: np.ndarray  # whether a window starts at the place
    ids: list  # item ids

    @classmethod
    def of(cls, items: pa.Table, length: int) -> Benchmark:
        split = split_words(items.column("text").combine_chunks(), ALNUM, lower=True)
        vocabulary, words = np.unique(split.ids, return_inverse=True)
        size = np.diff(split.bounds)
        left = split.bounds[1:][split.doc] - np.arange(len(split.ids))
        is_window = left >= np.minimum(length, size[split.doc])
        return cls(vocabulary, words + 1, left, split.doc, is_window, items.column("item_id").to_pylist())


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` in the order of the ``depth`` or more words that follow."""
    ranks, width = text.astype(np.uint64), 1
    order = np.argsort(ranks, kind="stable")
    while width < depth:
        after = np.zeros(len(text), np.uint64)
        after[:-width] = ranks[width:] + np.uint64(1)
        pairs = (ranks << np.uint64(32)) | after
        order = np.argsort(pairs, kind="stable")
        sorted_pairs = pairs[order]
        new = sorted_pairs[1:] != sorted_pairs[:-1]
        ranks = np.empty(len(text), np.uint64)
        ranks[order] = np.concatenate([[0], np.cumsum(new)])
        if new.all():
            break
        width *= 2
    return order


def _bisect(text: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray) -> np.ndarray:
    """First suffix in [low, high) whose word at ``depth`` is not below ``word``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        place = np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(text) - 1)
        below = text[place] < word
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _search(text: np.ndarray, items: Benchmark, length: int):
    """Longest match of every item suffix in ``text`` and where one of them
    starts; then the windows found: item place, first and last suffix, words."""
    order = suffix_array(text, int(items.left.max()))
    active = np.arange(len(items.words))
    low, high = np.zeros(len(active), np.int64), np.full(len(active), len(order))
    longest, at = np.zeros(len(active), np.int64), np.zeros(len(active), np.int64)
    found = []
    depth = 0
    while len(active):
        word = items.words[active + depth]
        first = _bisect(text, order, low, high, depth, word)
        last = _bisect(text, order, first, high, depth, word + 1)
        there = last > first
        active, low, high = active[there], first[there], last[there]
        depth += 1
        longest[active], at[active] = depth, order[low]
        whole = items.is_window[active] & (np.minimum(items.left[active], length) == depth)
        found.append((active[whole], low[whole], high[whole], np.full(int(whole.sum()), depth)))
        more = items.left[active] > depth
        active, low, high = active[more], low[more], high[more]
    return order, longest, at, [np.concatenate(x) for x in zip(*found)]


def _find(texts: pa.Array, items: Benchmark, length: int):
    """Hit words, (document, item) pairs and longest matches of one block of texts."""
    split = split_words(texts, ALNUM, lower=True)
    hit = np.zeros(len(split.ids) + 1, np.int64)
    longest = np.zeros(len(texts), np.int64)
    nothing = np.zeros(0, np.int64)
    number, known = look_up(split.ids, items.vocabulary)
    # A match runs over words that items hold, so the array needs no others. A
    # 0 stands between runs and between texts.
    shown = np.flatnonzero(known)
    if not len(shown):
        return split.bounds, hit[:-1] > 0, nothing, nothing, longest
    new = np.ones(len(shown), bool)
    new[1:] = (np.diff(shown) > 1) | (np.diff(split.doc[shown]) > 0)
    at = np.arange(len(shown)) + np.cumsum(new) - 1
    text = np.zeros(int(at[-1]) + 2, np.int64)
    origin = np.zeros(len(text), np.int64)
    text[at], origin[at] = number[shown] + 1, shown
    order, best, where, (place, low, high, size) = _search(text, items, length)
    np.maximum.at(longest, split.doc[origin[where[best > 0]]], best[best > 0])

    # Equal windows share their places; each distinct one is gone through once.
    _, one, window = np.unique(low * (length + 1) + size, return_index=True, return_inverse=True)
    times = (high - low)[one]
    start = origin[order[spread(low[one], times)]]
    np.add.at(hit, start, 1)
    np.add.at(hit, start + np.repeat(size[one], times), -1)
    n_docs = len(texts)
    window_of, holder = np.divmod(np.unique(np.repeat(np.arange(len(one)), times) * n_docs + split.doc[start]), n_docs)
    n_items = len(items.ids)
    shared = np.unique(window * n_items + items.item[place])
    first, last = (np.searchsorted(shared, (window_of + k) * n_items) for k in (0, 1))
    pairs = np.unique(np.repeat(holder, last - first) * n_items + shared[spread(first, last - first)] % n_items)
    return split.bounds, np.cumsum(hit)[:-1] > 0, *np.divmod(pairs, n_items), longest


def _finder(packed, length: int):
    """A column function that searches texts for one part of the benchmark and
    adds what earlier parts have found."""

    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        items = Benchmark(*packed.value)
        out = []
        for block in blocks([pa.record_batch([texts, before], ["text", "before"])], size=_BLOCK_BYTES):
            bounds, hit, holder, item, longest = _find(block.column("text"), items, length)
            ends = np.searchsorted(holder, np.arange(block.num_rows + 1))
            for k, earlier in enumerate(block.column("before").to_pylist()):
                own = hit[bounds[k] : bounds[k + 1]]
                named = {items.ids[x] for x in item[ends[k] : ends[k + 1]]} - {None}
                most = int(longest[k])
                if earlier:
                    own = own | np.unpackbits(np.frombuffer(earlier["hits"], np.uint8), count=len(own)).astype(bool)
                    named.update(earlier["items"])
                    most = max(most, earlier["longest"])
                out.append({"n_words": len(own), "n_hit": int(own.sum()), "hits": np.packbits(own).tobytes(), "items": sorted(named), "longest": most})
        return pa.array(out, _FOUND)

    return F.arrow_udf(find, _FOUND_DDL)


def matches(text: Column, benchmark: DataFrame, length: int = WINDOW, part_bytes: int = PART_BYTES) -> Column:
    """Where a text column holds items of ``benchmark`` (``item_id``, ``text``).

    A struct of ``n_words``, ``n_hit`` (words inside any window found),
    ``hits`` (a bit for each word), ``items`` (sorted ids of the items found)
    and ``longest`` (words of the longest verbatim match found).
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // part_bytes))
    found = F.lit(None).cast(f"struct<{_FOUND_DDL.replace(' ', ':').replace(',:', ',')}>")
    for part in range(n):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == part)
        packed = benchmark.sparkSession.sparkContext.broadcast(tuple(Benchmark.of(own.toArrow(), length)))
        found = _finder(packed, length)(text, found)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``documents``, all columns, without those that hold a window of an item."""
    return documents.filter(matches(documents["text"], benchmark, length)["n_hit"] == 0)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its words that benchmark items hold, the items
    concerned and the longest verbatim match."""
    documents = read_table(spark, base_dir, "documents")
    found = documents.select("doc_id", matches(documents["text"], read_table(spark, base_dir, "benchmark")).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.col("found.longest").alias("longest_match"),
    )
