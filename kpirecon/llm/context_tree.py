"""Context-tree weighting over bytes, worked out for whole tables of n-grams.

A byte is coded as eight binary decisions. Each decision has a tree of its own
whose nodes are the preceding 0, 1, ... ``DEPTH`` bytes. A node estimates the
next bit from its own counts (Krichevsky-Trofimov) and weighs that estimate
against its children's by how well each has coded the training text.

Once trained, the code length of a byte depends only on the byte and the
``DEPTH`` bytes before it, so it is worked out once for each distinct n-gram.
N-grams are packed into integers: nearest context byte first, then the bytes
before it, the coded byte last.

The trees of depth 2 and more under one pair of preceding bytes are independent
of all others, so shards can hold them. The two levels above are sums over the
shards (``Top``), of a fixed size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 5
GRAM = DEPTH + 1
# Nodes of a byte's binary decomposition: 1 to 255.
_NODES = 256
_HALF = np.log(0.5)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(gamma(x)) for x > 0, by Stirling's series from x + 6 on."""
    shift = np.ones_like(x)
    for k in range(6):
        shift *= x + k
    y = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * y * y)) / (y * y)) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of the counted bits."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Top(NamedTuple):
    """Counts and coded length of all nodes at depth 1: [preceding byte, node]."""

    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray  # sum of the children's log probabilities

    @classmethod
    def empty(cls) -> Top:
        return cls(*(np.zeros((256, _NODES)) for _ in range(3)))

    def __add__(self, other: Top) -> Top:
        return Top(*(a + b for a, b in zip(self, other)))


def _weigh(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node with children, and the weight of its own estimate."""
    both = np.logaddexp(own + _HALF, below + _HALF)
    return both, np.exp(own + _HALF - both)


class Trees:
    """Trees of depth 2 and more for the given distinct n-grams.

    ``counts`` are occurrences in training text; n-grams that only occur in
    other text have 0 and add nothing.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        grams = grams.astype(np.uint64)
        last = (grams & np.uint64(255)).astype(np.int64)
        context = (grams >> np.uint64(8)).astype(np.int64)
        bits = np.arange(8)
        self.n = len(grams)
        self.node = ((1 << bits) | (last[:, None] >> (8 - bits))).ravel()
        self.bit = ((last[:, None] >> (7 - bits)) & 1).ravel()
        self.context = np.repeat(context, 8)
        self.counts = np.repeat(counts.astype(np.float64), 8)
        # For each depth from the deepest: where each decision's node is, its
        # counts, and the weight of its own estimate.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        below_keys = below = None
        for depth in range(DEPTH, 1, -1):
            keys, at = np.unique((self.context >> (8 * (DEPTH - depth)) << 8) | self.node, return_inverse=True)
            zeros = np.bincount(at, self.counts * (1 - self.bit), len(keys))
            ones = np.bincount(at, self.counts * self.bit, len(keys))
            own = block_probability(zeros, ones)
            if below_keys is None:
                both, weight = own, np.ones(len(keys))
            else:
                parent = np.searchsorted(keys, (below_keys >> 16 << 8) | (below_keys & 255))
                both, weight = _weigh(own, np.bincount(parent, below, len(keys)))
            self.levels.append((at, zeros, ones, weight))
            below_keys, below = keys, both
        self.top = Top.empty()
        if self.n:
            at = (below_keys >> 16 << 8) | (below_keys & 255)
            self.top = Top(*(np.bincount(at, x, 256 * _NODES).reshape(256, _NODES) for x in (zeros, ones, below)))

    def code_lengths(self, top: Top) -> np.ndarray:
        """Log10 probability of each n-gram's last byte after the bytes before it.

        A context that training text does not hold says nothing; the deepest
        one that it holds stands in for it.
        """
        chance = np.full(self.n * 8, 0.5)
        known = np.zeros(self.n * 8, bool)
        for at, zeros, ones, weight in self.levels:
            chance, known = self._mix(chance, known, zeros[at], ones[at], weight[at])
        nearest = self.context >> (8 * (DEPTH - 1))
        both, weight = _weigh(block_probability(top.zeros, top.ones), top.below)
        chance, known = self._mix(chance, known, *(x[nearest, self.node] for x in (top.zeros, top.ones, weight)))
        zeros, ones = top.zeros.sum(0), top.ones.sum(0)
        _, weight = _weigh(block_probability(zeros, ones), both.sum(0))
        chance, _ = self._mix(chance, known, *(x[self.node] for x in (zeros, ones, weight)))
        return np.log10(chance).reshape(self.n, 8).sum(1)

    def _mix(self, chance, known, zeros, ones, weight):
        seen = zeros + ones
        own = (np.where(self.bit == 1, ones, zeros) + 0.5) / (seen + 1)
        return np.where(known, weight * own + (1 - weight) * chance, own), seen > 0
