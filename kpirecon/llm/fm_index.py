"""A compressed full-text index of word sequences, searched backwards.

The index holds the Burrows-Wheeler transform of its text in a wavelet matrix:
one bit vector for each bit of the alphabet, with a running count every 64 bits.
Suffixes are sorted as deep as the longest pattern searched for, no deeper.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, for many places at once."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = max(1, int(n_symbols - 1).bit_length())
        self.words: list[np.ndarray] = []
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        row = symbols
        for level in reversed(range(self.levels)):
            bit = (row >> level) & 1 == 1
            padded = np.zeros((len(bit) // 64 + 1) * 64, bool)
            padded[: len(bit)] = bit
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            self.words.append(words)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(int(len(bit) - np.count_nonzero(bit)))
            row = np.concatenate([row[~bit], row[bit]])
        # Where each symbol's run starts in the last, fully sorted row.
        first = np.zeros(n_symbols, np.int64)
        self.first = self._descend(np.arange(n_symbols), first)

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for k, level in enumerate(reversed(range(self.levels))):
            block, rest = place >> 6, (place & 63).astype(np.uint64)
            below = (np.uint64(1) << rest) - np.uint64(1)
            ones = self.ones[k][block] + np.bitwise_count(self.words[k][block] & below)
            place = np.where((symbol >> level) & 1 == 1, self.zeros[k] + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of symbol[i] before place[i]."""
        return self._descend(symbol, place) - self.first[symbol]


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Dense ranks of the pairs (high, low)."""
    pairs = (high.astype(np.uint64) << np.uint64(32)) | low.astype(np.uint64)
    order = np.argsort(pairs)
    pairs = pairs[order]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(np.concatenate([[0], pairs[1:] != pairs[:-1]]))
    return out


class FMIndex:
    """Index of a word sequence for patterns of ``depth`` words.

    ``text`` holds word numbers from 1; 0 separates passages, and a pattern
    never runs over it.
    """

    def __init__(self, text: np.ndarray, depth: int):
        if depth < 2:
            raise ValueError("patterns need two words at least")
        ranks, width = text.astype(np.int64), 1
        while width * 2 <= depth - 1:
            ranks, width = _ranks(ranks, np.roll(ranks, -width)), width * 2
        shorter = ranks if width == depth - 1 else _ranks(ranks, np.roll(ranks, width - depth + 1))
        self.order = np.argsort(_ranks(text, np.roll(shorter, -1)), kind="stable")
        before = np.roll(text, 1)[self.order]
        n_symbols = int(text.max(initial=0)) + 1
        self.wavelet = WaveletMatrix(before, n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        # Start of the run of suffixes that agree in their first depth - 1 words.
        group = shorter[self.order]
        new = np.concatenate([[True], group[1:] != group[:-1]])
        self.group_start = np.flatnonzero(new)[np.cumsum(new) - 1]

    def extend(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """One backward step: from the first suffix that starts with a pattern
        to the first that starts with ``word`` and the pattern."""
        return self.smaller[word] + self.wavelet.rank(word, place)

    def stream(self, passages: np.ndarray, start: np.ndarray, length: np.ndarray, depth: int) -> np.ndarray:
        """Search every window of ``depth`` words of passages known to the index.

        Passage i is ``passages[start[i]:start[i] + length[i]]``. All are read
        from their last word to the first in step; after each step the match
        is cut back to ``depth`` words, so a window costs one step. Returns,
        at the place of each window's first word, the first suffix in sorted
        order that starts with that window, and -1 elsewhere.
        """
        found = np.full(len(passages), -1, np.int64)
        order = np.argsort(-length, kind="stable")
        last, length = (start + length - 1)[order], length[order]
        place = np.zeros(len(order), np.int64)
        for step in range(int(length.max(initial=0))):
            n = int(np.searchsorted(-length, -step, "left"))
            at = last[:n] - step
            place = place[:n]
            if step >= depth:
                place = self.group_start[place]
            place = self.extend(passages[at], place)
            if step >= depth - 1:
                found[at] = place
        return found
