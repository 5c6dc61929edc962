"""Words of whole texts as arrays of 64-bit ids, worked out a block of
documents at a time.

Texts arrive as Arrow columns. Their UTF-8 bytes are classified and hashed
with array operations, so no Python object is made per word. A word's id
depends on its bytes alone, so ids agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kpirecon.llm.chunks import spread

# Bytes of text worked on at once; bounds a task's memory at about 40 times this.
BLOCK_BYTES = 2_000_000

# Shingle hashes have 48 bits, so that a row number fits beside one.
SHINGLE_BITS = 48
_MOST_ROWS = 1 << (64 - SHINGLE_BITS)

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Words split at white space: [^\x20\x09-\x0D]+
SPACED = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
# Words of ASCII digits, lower-case letters and all non-ASCII characters.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Words(NamedTuple):
    """Words of one block of documents, in text order."""

    ids: np.ndarray  # 64-bit id of each word
    doc: np.ndarray  # row of the block that holds each word
    start: np.ndarray  # first byte in ``data``
    end: np.ndarray  # byte after the last
    bounds: np.ndarray  # words of row i are bounds[i]:bounds[i + 1]
    data: np.ndarray  # UTF-8 bytes of the block (lower-cased if asked for)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n + 1 offsets of its rows (a null
    has no bytes)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def split_words(column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words of a text column: maximal runs of ``word_bytes`` within one row,
    after lower-casing A-Z if asked for."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = word_bytes[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if n else inside
    after = np.concatenate([inside[1:], [False]]) if n else inside
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(n, _BASE), out=total[1:])
    ids = mix((total[end] - total[start]) * _powers(n, pow(_BASE, -1, 2**64))[start])
    bounds = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(column)), np.diff(bounds))
    return Words(ids, doc, start, end, bounds, data)


def windows(ids: np.ndarray, length: int) -> np.ndarray:
    """64-bit id of the ``length`` words starting at each word (of those that
    have so many after them in the block)."""
    n = max(0, len(ids) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + ids[k : k + n]
    return mix(out)


def sequence_ids(flat: np.ndarray, size: np.ndarray) -> np.ndarray:
    """64-bit id of each of the word sequences that stand in ``flat`` one after the other."""
    if not len(size):
        return np.zeros(0, np.uint64)
    begins = np.cumsum(size) - size
    place = np.arange(len(flat)) - np.repeat(begins, size)
    return mix(np.add.reduceat(mix(flat + place.astype(np.uint64)), begins) + size.astype(np.uint64))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. ``np.unique`` puts them into a hash
    table first, which takes many times as long as sorting them."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, how many there
    are, and a 64-bit id of each set."""
    words = split_words(texts, lower=True)
    count = np.diff(words.bounds)
    n = max(0, len(words.ids) - length + 1)
    inside = np.flatnonzero(words.doc[:n] == words.doc[length - 1 :]) if n else np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < length))
    whole = sequence_ids(words.ids[spread(words.bounds[short], count[short])], count[short])
    doc = np.concatenate([words.doc[inside], short]).astype(np.uint64)
    shingles = np.concatenate([windows(words.ids, length)[inside], whole])
    rest = np.uint64(64 - SHINGLE_BITS)
    keys = sorted_distinct((doc << np.uint64(SHINGLE_BITS)) | (shingles >> rest))
    size = np.bincount((keys >> np.uint64(SHINGLE_BITS)).astype(np.int64), minlength=len(texts))
    shingles = keys & np.uint64((1 << SHINGLE_BITS) - 1)
    ids = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(size)
    if len(filled):
        starts = (np.cumsum(size) - size)[filled]
        ids[filled] = mix(np.add.reduceat(mix(shingles), starts) + size[filled].astype(np.uint64))
    return shingles, size, ids


def row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of no more rows than ``shingle_sets`` takes."""
    for block in blocks(batches):
        for row in range(0, block.num_rows, _MOST_ROWS):
            yield block.slice(row, _MOST_ROWS)
