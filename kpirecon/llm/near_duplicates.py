"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

The join finds every pair above the threshold, not most of them:

1. Documents with equal sets are one node. One chunk of documents answers for it.
2. A set's hashes are dealt into parts and those of a part are XORed into one
   word. A shingle that one of two sets lacks changes one word at most, so the
   number of words in which two sketches differ is a lower bound of the sets'
   symmetric difference. Sets of a size band that are similar enough differ in
   fewer shingles than there are parts, so they share a word. Shards bring
   equal words together.
3. Sets that share a word meet at the home that the word's first holder names.
   Short bit sketches go there first; sets whose sketches differ too much from
   all others, such as those with only a common passage, go no further. The
   similarity of the rest is computed exactly. A similar group names few
   different homes. A large home is split into tiles, so that every two blocks
   of its sets meet in one.
4. Links are traced from set to set. A set is only compared with those not yet
   reached, so a group of copies costs about one comparison for each.

Parts without shingles share nothing. A set that fills too few parts is dealt
out again with other hashes. Two such sets meet there, all others in the first
sketch.

Defined results: a document without words, or without text, has no shingles and
is linked with nothing. Rows that repeat a document id are separate rows with
that id. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.llm.chunks import by_shard, chunk_of, count_chunks, ddl, distinct_pairs, sizes, spread, table, unpack
from kpirecon.llm.components import components
from kpirecon.llm.storage import stored
from kpirecon.llm.words import SHINGLE_BITS, mix, row_blocks, shingle_sets
from kpirecon.sources.tables import read_table

# Shingles of all sets that meet in one tile of a home.
TILE_SHINGLES = 4_000_000

# The largest sets of a size band against those of the band below. Wider bands
# need fewer second sketches, narrower ones put more shingles into each part.
BAND_WIDTH = 1.4

_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64())])
_SHARED = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("words", pa.binary()), ("places", pa.binary()), ("levels", pa.binary())])
_HOMES = pa.schema([("chunk", pa.int32()), ("places", pa.binary()), ("homes", pa.binary())])
_SKETCHES = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("places", pa.binary()), ("homes", pa.binary()), ("sizes", pa.binary()), ("bits", pa.binary())])
_SENT = pa.schema([("shard", pa.int32()), ("homes", pa.binary()), ("sets", pa.binary()), ("sizes", pa.binary()), ("shingles", pa.binary())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _name_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches):
        _, size, ids = shingle_sets(block.column("text"), length)
        yield pa.record_batch([block.column("doc_id").cast(pa.int64()), pa.array(size, pa.int64()), pa.array(ids.view(np.int64))], schema=_SETS)


def _chunk_sets(docs: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct non-empty sets of a chunk in the order of their ids: shingles, sizes, ids."""
    parts = [shingle_sets(block.column("text"), length) for block in row_blocks(docs.to_batches())]
    shingles, size, ids = (np.concatenate(x) for x in zip(*parts))
    distinct, first = np.unique(ids, return_index=True)
    filled = size[first] > 0
    distinct, first = distinct[filled], first[filled]
    return shingles[spread((np.cumsum(size) - size)[first], size[first])], size[first], distinct


class Bands:
    """Size bands, each with sketches of its own.

    Similar sets are in one band or in neighbouring ones. A set has a sketch
    for its own band, and one for the next if that can hold a partner.
    """

    def __init__(self, percent: int):
        # Below, sets would have too few shingles to fill the parts they need.
        if not 80 <= percent <= 100:
            raise ValueError("the similarity is a percentage from 80 to 100")
        self.percent = percent
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_WIDTH)))
        self.tops = np.array(tops)

    def of(self, size: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tops, size)

    def reach(self, size: np.ndarray) -> np.ndarray:
        """The band of the largest sets that can be similar to sets of ``size``."""
        return self.of(size * 100 // self.percent)

    def differ(self, size: np.ndarray, band: int) -> np.ndarray:
        """The most shingles in which a set can differ from a similar one, if neither is above the band."""
        partner = np.minimum(size * 100 // self.percent, self.tops[band])
        return (size + partner) * (100 - self.percent) // (100 + self.percent)

    def parts(self, band: int) -> int:
        """Parts of the band's sketches: enough that most sets fill one more than can differ."""
        top = int(self.tops[band])
        needed = int(self.differ(np.array(top), band)) + 1
        parts = needed
        while parts < top:
            empty = parts * (1 - 1 / parts) ** top
            if parts - empty - math.sqrt(empty) / 2 >= needed:
                break
            parts += 1 + parts // 100
        return parts if needed > 1 else 0


def _sketch_words(shingles: np.ndarray, size: np.ndarray, differ: np.ndarray, parts: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of all sets' sketches and the set of each: the first filled
    parts, one more than can differ. Of two similar sets, the one that stops
    first has an equal word among its own, and the other has sent that too."""
    words, owners = [], []
    own = np.arange(len(size))
    turn = 0
    while len(own):
        owner = np.repeat(np.arange(len(own)), size)
        part = ((shingles >> np.uint64(SHINGLE_BITS - 32)) * np.uint64(parts)) >> np.uint64(32)
        new = np.ones(len(part), bool)
        new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        start = np.flatnonzero(new)
        word = np.bitwise_xor.reduceat(mix(shingles + np.uint64(1)), start)
        filled = np.bincount(owner[start], minlength=len(own))
        sent = spread(np.cumsum(filled) - filled, np.minimum(filled, differ + 1))
        start, word = start[sent], word[sent]
        words.append(mix(word ^ mix(part[start] + np.uint64((band << 40) + (turn << 32) + 1))))
        owners.append(own[owner[start]])
        again = filled <= differ
        if not again.any():
            break
        turn += 1
        kept = again[owner]
        shingles = mix(shingles[kept] + np.uint64(turn << 50 & 2**64 - 1)) >> np.uint64(64 - SHINGLE_BITS)
        shingles = shingles[np.lexsort((shingles, owner[kept]))]
        size, own, differ = size[again], own[again], differ[again]
    return np.concatenate(words), np.concatenate(owners)


def _pack(shingles: np.ndarray) -> bytes:
    """Shingle hashes without their two empty bytes."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : SHINGLE_BITS // 8].tobytes()


def _unpack(messages: pa.Table, name: str) -> np.ndarray:
    packed = unpack(messages, name, np.uint8).reshape(-1, SHINGLE_BITS // 8)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, : SHINGLE_BITS // 8] = packed
    return out.view("<u8").ravel()


def _share_words(docs: pa.Table, owned: pa.Table, length: int, bands: Bands, n: int) -> pa.Table:
    if not docs.num_rows or not owned.num_rows:
        return _SHARED.empty_table()
    chunk = docs.column("chunk")[0].as_py()
    shingles, size, ids = _chunk_sets(docs, length)
    mine = np.isin(ids, owned.column("set_id").combine_chunks().to_numpy(zero_copy_only=False).view(np.uint64))
    start, band = np.cumsum(size) - size, bands.of(size)
    words, places, levels = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
    reach = bands.reach(size)
    for level in range(int(reach.max(initial=-1)) + 1):
        parts = bands.parts(level)
        here = np.flatnonzero(mine & ((band == level) | (reach == level)))
        if parts and len(here):
            word, owner = _sketch_words(shingles[spread(start[here], size[here])], size[here], bands.differ(size[here], level), parts, level)
            words.append(word)
            places.append(here[owner])
            levels.append(np.full(len(word), level, np.uint8))
    words, places, levels = map(np.concatenate, (words, places, levels))
    order, groups = by_shard((words >> np.uint64(32)) % np.uint64(n), n)
    # Few chunks hold more sets than two bytes can number.
    kind = np.uint16 if len(ids) <= 1 << 16 else np.uint32
    words, places, levels = words[order].astype(np.uint32), places[order].astype(kind), levels[order]
    return table(_SHARED, ((k, chunk, words[a:b].tobytes(), places[a:b].tobytes(), levels[a:b].tobytes()) for k, a, b in groups))


def _name_homes(messages: pa.Table, bands: Bands) -> pa.Table:
    words, levels = unpack(messages, "words", np.uint32), unpack(messages, "levels", np.uint8)
    places = [np.frombuffer(x, f"u{len(x) // len(y)}").astype(np.uint64) for x, y in zip(*(messages.column(c).to_pylist() for c in ("places", "levels")))]
    chunk = np.repeat(messages.column("chunk").to_numpy(), [len(x) for x in places]).astype(np.uint64)
    holder = (chunk << np.uint64(32)) | np.concatenate(places)
    order = np.argsort((words.astype(np.uint64) << np.uint64(8)) | levels, kind="stable")
    words, levels, holder = words[order], levels[order], holder[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (levels[1:] != levels[:-1])
    start = np.flatnonzero(new)
    times = np.diff(np.append(start, len(words)))
    # The same few sets come first in most of the words that similar sets share.
    first = np.minimum.reduceat(mix(holder), start) if len(start) else mix(holder)
    shared = times > 1
    at = spread(start[shared], times[shared])
    home, holder = np.repeat(first[shared], times[shared]), holder[at]
    tiles = np.ceil(times * bands.tops[levels[start]] * 2.0 / TILE_SHINGLES).astype(np.int64)
    tiles = np.repeat(np.where(tiles > 1, 1 << np.ceil(np.log2(np.maximum(tiles, 1))).astype(np.int64), 1)[shared], times[shared])
    # Block i of a split home goes to the tiles (i, j) and (j, i) of all blocks j.
    copy = spread(np.zeros(len(tiles), np.int64), tiles)
    row = np.repeat(np.arange(len(tiles)), tiles)
    block = (mix(holder ^ np.uint64(0xABCD)) % tiles.astype(np.uint64)).astype(np.int64)[row]
    tile = np.minimum(block, copy) * (1 << 20) + np.maximum(block, copy)
    home = np.where(tiles[row] > 1, mix(home[row] + (tile * (1 << 21) + tiles[row]).astype(np.uint64)), home[row])
    holder, home = distinct_pairs(holder[row], home)
    named, begin = np.unique(holder >> np.uint64(32), return_index=True)
    places = holder.astype(np.uint32)
    return table(_HOMES, ((int(c), places[a:b].tobytes(), home[a:b].tobytes()) for c, a, b in zip(named, begin, [*begin[1:], len(home)])))


def _sketch_width(size: np.ndarray) -> np.ndarray:
    """Bits of a set's parity sketch: a power of two, at least twice its shingles."""
    return np.left_shift(1, np.ceil(np.log2(np.maximum(size * 2, 64))).astype(np.int64))


def parity_sketches(shingles: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sketches of all sets side by side, in 64-bit words: a bit tells whether an
    odd number of shingles fell on it."""
    width = _sketch_width(size)
    bit = (shingles & np.repeat(width - 1, size).astype(np.uint64)).astype(np.int64) + np.repeat(np.cumsum(width) - width, size)
    odd = np.bincount(bit, minlength=int(width.sum())) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<u8")


def may_link(bits: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to another one, by their sketches. A shingle
    that one of two sets lacks flips one bit, so two sets differ in no fewer
    shingles than their sketches in bits."""
    width = _sketch_width(size) // 64
    least = int(width.min())
    start = np.cumsum(width) - width
    # Wider sketches are folded to the narrowest, which keeps the bound.
    sketches = np.zeros((len(size), least), np.uint64)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        sketches[own] = np.bitwise_xor.reduce(bits[spread(start[own], width[own])].reshape(len(own), w // least, least), axis=1)
    near = np.zeros(len(size), bool)
    for k in range(len(size)):
        if not near[k]:
            differ = np.bitwise_count(sketches ^ sketches[k]).sum(axis=1, dtype=np.int64)
            similar = differ * (100 + percent) <= (size + size[k]) * (100 - percent)
            similar &= 100 * np.minimum(size, size[k]) >= percent * np.maximum(size, size[k])
            if similar.sum() > 1:
                near |= similar
    return near


def _send_sketches(docs: pa.Table, answers: pa.Table, length: int, n: int) -> pa.Table:
    if not answers.num_rows:
        return _SKETCHES.empty_table()
    chunk = docs.column("chunk")[0].as_py()
    shingles, size, _ = _chunk_sets(docs, length)
    home, place = distinct_pairs(unpack(answers, "homes"), unpack(answers, "places", np.uint32))
    named, of = np.unique(place, return_inverse=True)
    bits = parity_sketches(shingles[spread((np.cumsum(size) - size)[named], size[named])], size[named])
    width = _sketch_width(size[named]) // 64
    start = np.cumsum(width) - width
    order, groups = by_shard(home % np.uint64(n), n)
    home, place, of = home[order], place[order], of[order]
    return table(_SKETCHES, (
        (k, chunk, place[a:b].tobytes(), home[a:b].tobytes(), size[place[a:b]].tobytes(), bits[spread(start[of[a:b]], width[of[a:b]])].tobytes())
        for k, a, b in groups))


def _drop_strangers(messages: pa.Table, percent: int) -> pa.Table:
    """Of the sets that meet at a home, name those that may link there."""
    homes, places, size, bits = (unpack(messages, c, k) for c, k in (("homes", np.uint64), ("places", np.uint32), ("sizes", np.int64), ("bits", np.uint64)))
    chunk = np.repeat(messages.column("chunk").to_numpy(), sizes(messages, "homes"))
    width = _sketch_width(size) // 64
    start = np.cumsum(width) - width
    order = np.argsort(homes, kind="stable")
    kept = np.zeros(len(homes), bool)
    for own in np.split(order, np.flatnonzero(np.diff(homes[order])) + 1):
        if len(own) > 1:
            kept[own] = may_link(bits[spread(start[own], width[own])], size[own], percent)
    homes, places, chunk = homes[kept], places[kept], chunk[kept]
    order = np.argsort(chunk, kind="stable")
    homes, places = homes[order], places[order]
    named, begin = np.unique(chunk[order], return_index=True)
    return table(_HOMES, ((int(c), places[a:b].tobytes(), homes[a:b].tobytes()) for c, a, b in zip(named, begin, [*begin[1:], len(homes)])))


def _send_sets(docs: pa.Table, answers: pa.Table, length: int, n: int) -> pa.Table:
    if not answers.num_rows:
        return _SENT.empty_table()
    shingles, size, ids = _chunk_sets(docs, length)
    start = np.cumsum(size) - size
    home, place = distinct_pairs(unpack(answers, "homes"), unpack(answers, "places", np.uint32))
    order, groups = by_shard(home % np.uint64(n), n)
    home, place = home[order], place[order]
    return table(_SENT, (
        (k, home[a:b].tobytes(), ids[place[a:b]].tobytes(), size[place[a:b]].tobytes(), _pack(shingles[spread(start[place[a:b]], size[place[a:b]])]))
        for k, a, b in groups))


def linked_groups(shingles: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """The number of each set's group: sets that a chain of links connects."""
    n_distinct, names = 0, shingles
    if len(shingles):
        distinct, names = np.unique(shingles, return_inverse=True)
        n_distinct = len(distinct)
    start = np.cumsum(size) - size
    group = np.full(len(size), -1)
    marked = np.zeros(n_distinct, bool)
    # Sets not reached yet, and their shingles side by side.
    rest, rest_names, rest_start = np.arange(len(size)), names, start
    alive = np.ones(len(size), bool)
    for seed in range(len(size)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        reached = [seed]
        while reached:
            at = reached.pop()
            alive &= group[rest] < 0
            if alive.sum() * 2 <= len(rest):
                rest = rest[alive]
                rest_names = names[spread(start[rest], size[rest])]
                rest_start = np.cumsum(size[rest]) - size[rest]
                alive = np.ones(len(rest), bool)
            if not len(rest):
                return group
            own = names[start[at] : start[at] + size[at]]
            marked[own] = True
            both = np.add.reduceat(marked[rest_names], rest_start, dtype=np.int64)
            marked[own] = False
            linked = rest[alive & (100 * both >= percent * (size[at] + size[rest] - both))]
            group[linked] = seed
            reached.extend(linked.tolist())
    return group


def _link_sets(sent: pa.Table, percent: int) -> pa.Table:
    homes, ids, size = (unpack(sent, c, k) for c, k in (("homes", np.uint64), ("sets", np.int64), ("sizes", np.int64)))
    shingles = _unpack(sent, "shingles")
    start = np.cumsum(size) - size
    order = np.argsort(homes, kind="stable")
    cuts = np.flatnonzero(np.diff(homes[order])) + 1
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for own in np.split(order, cuts):
        if len(own) > 1:
            group = linked_groups(shingles[spread(start[own], size[own])], size[own], percent)
            linked = np.flatnonzero(group != np.arange(len(own)))
            a.append(ids[own[linked]])
            b.append(ids[own[group[linked]]])
    return pa.table([np.concatenate(a), np.concatenate(b)], schema=_LINKS)


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links connect: ``doc_id``, ``n_shingles`` (of
    ``length`` words, lower-cased) and ``component_id``, the smallest id in the
    group. Two documents link when ``percent`` of their shingles are common."""
    bands = Bands(percent)
    texts = documents.select("doc_id", "text")
    n = count_chunks(texts)
    sets = stored(texts.mapInArrow(lambda batches: _name_sets(batches, length), ddl(_SETS)))
    owned = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    docs = texts.select(chunk_of("doc_id", n).alias("chunk"), "doc_id", "text").groupBy("chunk")
    shared = docs.cogroup(owned.select(chunk_of("doc_id", n).alias("chunk"), "set_id").groupBy("chunk")).applyInArrow(
        lambda d, o: _share_words(d, o, length, bands, n), ddl(_SHARED))
    homes = shared.groupBy("shard").applyInArrow(lambda m: _name_homes(m, bands), ddl(_HOMES)).groupBy("chunk")
    sketches = docs.cogroup(homes).applyInArrow(lambda d, a: _send_sketches(d, a, length, n), ddl(_SKETCHES))
    homes = sketches.groupBy("shard").applyInArrow(lambda m: _drop_strangers(m, percent), ddl(_HOMES)).groupBy("chunk")
    sent = docs.cogroup(homes).applyInArrow(lambda d, a: _send_sets(d, a, length, n), ddl(_SENT))
    roots = components(sent.groupBy("shard").applyInArrow(lambda s: _link_sets(s, percent), ddl(_LINKS)))

    # Smallest document of each set, then of each group of sets.
    least = owned.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = least.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_set = least.select("set_id", "root").join(smallest, "root").select("set_id", "component_id")
    return (
        sets.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id"))).join(of_set, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: 85 of 100 four-word
    shingles in common, directly or through other documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"), length=4, percent=85)
