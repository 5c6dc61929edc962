"""Removing passages that an earlier document already holds.

A window is ``length`` consecutive words of one document. Every word covered
by a window whose words also start somewhere in a document with a smaller id
is removed.

Equal windows must meet, whatever documents hold them, without comparing
documents with each other. Each window therefore goes to the shard that its
anchor names: the smallest hash among the short word runs inside it. Neighbouring
windows mostly share an anchor and travel as one passage. Three exchanges do
the work:

1. Chunks of documents tell the shards which anchors they hold.
2. Shards answer with the anchors that more than one document holds. Passages
   under any other anchor occur once and are not looked at again.
3. Chunks send the remaining passages, each distinct one once. A shard indexes
   its passages in a compressed full-text index, streams them through it by
   backward search, and answers with the first document of each repeated window.

An anchor that many chunks hold, such as part of a licence line, would gather
all its passages in one shard. Its windows are dealt out singly instead, each
by its own hash.

Defined results: a null or empty text has no words and keeps none. Rows that
repeat a document id count as one document, so they do not remove each other's
words. A missing id sorts last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.llm.chunks import by_shard, chunk_of, count_chunks, ddl, ids_of, look_up, sizes, spread, table, unpack
from kpirecon.llm.fm_index import FMIndex
from kpirecon.llm.words import Words, blocks, mix, sequence_ids, split_words, windows
from kpirecon.sources.tables import read_table

# Words in the runs that anchors are chosen from.
ANCHOR_WORDS = 5
# Anchors held by more chunks than this are dealt out window by window.
COMMON_ANCHOR = 64
_MOST_WINDOWS = 16

_TO_SHARDS = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("anchors", pa.binary()), ("shared", pa.binary())])
_TO_CHUNKS = pa.schema([("chunk", pa.int32()), ("anchors", pa.binary()), ("common", pa.binary())])
_PASSAGES = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("words", pa.binary()), ("lengths", pa.binary()),
                       ("first", pa.binary()), ("shared", pa.binary())])
_FOUND = pa.schema([("chunk", pa.int32()), ("windows", pa.binary()), ("first", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window that lies within one document, and its anchor."""
    n = len(words.ids) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    short = min(ANCHOR_WORDS, length)
    runs = windows(words.ids, short)
    lowest = runs[:n].copy()
    for k in range(1, length - short + 1):
        np.minimum(lowest, runs[k : k + n], out=lowest)
    at = np.flatnonzero(words.doc[:n] == words.doc[length - 1 :])
    return at, lowest[at]


def _distinct(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the first place of each among the smallest documents
    that hold it, and whether two documents or more hold it."""
    order = np.lexsort((doc, keys))
    keys, doc = keys[order], doc[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(keys))[: len(at)] - 1
    return keys[at], order[at], doc[last] != doc[at]


def _name_anchors(docs: pa.Table, length: int, n: int) -> pa.Table:
    chunk = docs.column("chunk")[0].as_py()
    keys, owner = [], []
    for block in blocks(docs.to_batches()):
        words = split_words(block.column("text"))
        at, anchor = _anchors(words, length)
        new = np.ones(len(at), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (words.doc[at[1:]] != words.doc[at[:-1]])
        keys.append(anchor[new])
        owner.append(ids_of(block.column("doc_id"))[words.doc[at[new]]])
    anchor, _, shared = _distinct(np.concatenate(keys), np.concatenate(owner))
    order, parts = by_shard(mix(anchor) % np.uint64(n), n)
    anchor, shared = anchor[order], shared[order]
    return table(_TO_SHARDS, ((k, chunk, anchor[a:b].tobytes(), shared[a:b].tobytes()) for k, a, b in parts))


def _repeated_anchors(messages: pa.Table) -> pa.Table:
    anchor, shared = unpack(messages, "anchors"), unpack(messages, "shared", bool)
    distinct, place, holders = np.unique(anchor, return_inverse=True, return_counts=True)
    repeated = holders > 1
    repeated[place[shared]] = True
    common = holders > COMMON_ANCHOR
    ends = np.cumsum(np.concatenate([[0], sizes(messages, "anchors")]))
    rows = []
    for chunk, a, b in zip(messages.column("chunk").to_pylist(), ends[:-1], ends[1:]):
        own = place[a:b][repeated[place[a:b]]]
        if len(own):
            rows.append((chunk, distinct[own].tobytes(), common[own].tobytes()))
    return table(_TO_CHUNKS, rows)


def _send_passages(docs: pa.Table, answers: pa.Table, length: int, n: int) -> pa.Table:
    repeated, common = unpack(answers, "anchors"), unpack(answers, "common", bool)
    if not len(repeated) or not docs.num_rows:
        return _PASSAGES.empty_table()
    chunk = docs.column("chunk")[0].as_py()
    order = np.argsort(repeated)
    repeated, common = repeated[order], common[order]
    parts = []
    for block in blocks(docs.to_batches()):
        words = split_words(block.column("text"))
        at, anchor = _anchors(words, length)
        place, there = look_up(anchor, repeated)
        at, anchor, single = at[there], anchor[there], common[place[there]]
        if not len(at):
            continue
        # A passage: neighbouring windows under one anchor.
        new = np.ones(len(at), bool)
        new[1:] = single[1:] | (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
        run = np.flatnonzero(new)[np.cumsum(new) - 1]
        new |= (np.arange(len(at)) - run) % _MOST_WINDOWS == 0
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(at))) + length - 1
        start, doc = at[first], ids_of(block.column("doc_id"))[words.doc[at[first]]]
        flat = spread(start, size)
        content = sequence_ids(words.ids[flat], size)
        shard = np.where(single[first], content, mix(anchor[first])) % np.uint64(n)
        parts.append((words.ids[flat], size, doc, content, shard))
    if not parts:
        return _PASSAGES.empty_table()
    flat, size, doc, content, shard = map(np.concatenate, zip(*parts))
    _, kept, shared = _distinct(content, doc)
    begins = np.cumsum(size) - size
    order, groups = by_shard(shard[kept], n)
    kept, shared = kept[order], shared[order]
    rows = []
    for k, a, b in groups:
        own = kept[a:b]
        rows.append((k, chunk, flat[spread(begins[own], size[own])].tobytes(), size[own].astype(np.uint8).tobytes() if length + _MOST_WINDOWS < 256
                     else size[own].astype(np.uint32).tobytes(), doc[own].tobytes(), shared[a:b].tobytes()))
    return table(_PASSAGES, rows)


def _first_holders(messages: pa.Table, length: int) -> pa.Table:
    """Index the passages of a shard, stream them through the index and tell
    each chunk the first document of its windows that another one holds."""
    flat, doc = unpack(messages, "words"), unpack(messages, "first", np.int64)
    size = unpack(messages, "lengths", np.uint8 if length + _MOST_WINDOWS < 256 else np.uint32).astype(np.int64)
    shared = unpack(messages, "shared", bool)
    begins = np.cumsum(size) - size
    _, one, copy_of = np.unique(sequence_ids(flat, size), return_index=True, return_inverse=True)
    # The index holds each distinct passage once, with a separator after it.
    number = np.unique(flat, return_inverse=True)[1] + 1
    length_of = size[one]
    start = np.cumsum(length_of + 1) - length_of - 1
    text = np.zeros(int((length_of + 1).sum()), np.int64)
    text[spread(start, length_of)] = number[spread(begins[one], length_of)]
    index = FMIndex(text, length)
    found = index.stream(text, start, length_of, length)

    # Every window of every message, with the suffix that stands for its words.
    n_windows = size - length + 1
    suffix = found[spread(start[copy_of], n_windows)]
    holder = np.repeat(doc, n_windows)
    first = np.full(len(text), np.iinfo(np.int64).max, np.int64)
    np.minimum.at(first, suffix, holder)
    wanted = (first[suffix] < holder) | np.repeat(shared, n_windows)
    place = spread(begins, n_windows)[wanted]
    names = np.zeros(len(place), np.uint64)
    for k in range(length):
        names = names * np.uint64(0xD6E8FEB86659FD93) + flat[place + k]
    names, first = mix(names), first[suffix[wanted]]
    owner = np.repeat(np.repeat(np.arange(messages.num_rows), sizes(messages, "first")), n_windows)[wanted]
    ends = np.searchsorted(owner, np.arange(messages.num_rows + 1))
    chunks = messages.column("chunk").to_pylist()
    return table(_FOUND, ((chunks[k], names[a:b].tobytes(), first[a:b].tobytes()) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a))


def _keep_rest(docs: pa.Table, answers: pa.Table, length: int) -> pa.Table:
    if not docs.num_rows:
        return _KEPT.empty_table()
    names, first = unpack(answers, "windows"), unpack(answers, "first", np.int64)
    order = np.lexsort((first, names))
    names, first = names[order], first[order]
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    names, first = names[new], first[new]
    out = []
    for block in blocks(docs.to_batches()):
        words = split_words(block.column("text"))
        own = ids_of(block.column("doc_id"))
        n = len(words.ids)
        starts = np.zeros(n + length, np.int64)
        if n >= length and len(names):
            place, there = look_up(windows(words.ids, length), names)
            at = np.flatnonzero(there & (words.doc[: n - length + 1] == words.doc[length - 1 :]))
            at = at[first[place[at]] < own[words.doc[at]]]
            starts[at] += 1
            starts[at + length] -= 1
        removed = np.cumsum(starts)[:n] > 0
        out.append(pa.record_batch([
            block.column("doc_id").cast(pa.int64()),
            pa.array(np.diff(words.bounds), pa.int64()),
            pa.array(np.bincount(words.doc[removed], minlength=block.num_rows), pa.int64()),
            _join(words, ~removed, block.num_rows),
        ], schema=_KEPT))
    return pa.Table.from_batches(out, _KEPT)


def _join(words: Words, kept: np.ndarray, n_docs: int) -> pa.Array:
    """The kept words of each document, joined by one space."""
    doc, start = words.doc[kept], words.start[kept]
    size = words.end[kept] - start
    last = np.ones(len(doc), bool)
    last[:-1] = doc[1:] != doc[:-1]
    size = size + ~last
    data = np.append(words.data, np.uint8(0x20))[spread(start, size)] if len(size) else np.zeros(0, np.uint8)
    data[(np.cumsum(size) - 1)[~last]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(np.bincount(doc, size, n_docs).astype(np.int64))]).astype(np.int32)
    return pa.StringArray.from_buffers(n_docs, pa.py_buffer(offsets), pa.py_buffer(data))


def drop_repeated_passages(documents: DataFrame, length: int = 13) -> DataFrame:
    """Each document without the words that a repeated window covers.

    Reads ``doc_id`` and ``text`` and returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by single spaces.
    """
    texts = documents.select("doc_id", "text")
    n = count_chunks(texts)
    docs = texts.select(chunk_of(F.coalesce("doc_id", F.xxhash64("text")), n).alias("chunk"), "doc_id", "text").groupBy("chunk")
    repeated = (
        docs.applyInArrow(lambda t: _name_anchors(t, length, n), ddl(_TO_SHARDS))
        .groupBy("shard").applyInArrow(_repeated_anchors, ddl(_TO_CHUNKS))
    )
    found = (
        docs.cogroup(repeated.groupBy("chunk")).applyInArrow(lambda t, a: _send_passages(t, a, length, n), ddl(_PASSAGES))
        .groupBy("shard").applyInArrow(lambda m: _first_holders(m, length), ddl(_FOUND))
    )
    return docs.cogroup(found.groupBy("chunk")).applyInArrow(lambda t, a: _keep_rest(t, a, length), ddl(_KEPT))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words, the number that repeat an
    earlier document, and a fingerprint of the text that is left."""
    kept = drop_repeated_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
