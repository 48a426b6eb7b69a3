"""FM-index over a sequence of small integers: exact phrase search without scanning it.

All phrases are searched together: each step is a few NumPy operations on arrays with
one entry per phrase.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling."""
    n = len(symbols)
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - width)] = rank[width:] + 1
        keys = rank * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        if n < 2 or rank[order[-1]] == n - 1:
            return order
        width *= 2


class WaveletTree:
    """How often a symbol occurs before a position, by one bit of the symbol a level."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self.levels: list[tuple[np.ndarray, int]] = []
        for bit in range(n_bits - 1, -1, -1):
            ones = symbols >> bit & 1
            before = np.concatenate(([0], np.cumsum(ones)))
            n_zeros = len(symbols) - int(before[-1])
            self.levels.append((before, n_zeros))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before the position given with it."""
        starts = np.zeros_like(ends)
        for depth, (before, n_zeros) in enumerate(self.levels):
            one = (symbols >> (len(self.levels) - 1 - depth) & 1).astype(bool)
            starts = np.where(one, n_zeros + before[starts], starts - before[starts])
            ends = np.where(one, n_zeros + before[ends], ends - before[ends])
        return ends - starts

    def at(self, places: np.ndarray) -> np.ndarray:
        """Symbols at the given positions."""
        symbols = np.zeros_like(places)
        for before, n_zeros in self.levels:
            one = before[places + 1] - before[places]
            symbols = symbols * 2 + one
            places = np.where(one == 1, n_zeros + before[places], places - before[places])
        return symbols


class FMIndex:
    """Index of ``symbols``, integers from 1; every 16th position is stored to locate matches."""

    SAMPLE = 16

    def __init__(self, symbols: np.ndarray):
        text = np.concatenate((symbols, [0])).astype(np.int64)
        order = suffix_order(text)
        self.tree = WaveletTree(text[order - 1], int(text.max()).bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        sampled = order % self.SAMPLE == 0
        self.n_sampled = np.concatenate(([0], np.cumsum(sampled)))
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (rows of equal length), read backwards."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n_sampled.size - 1)
        for symbols in phrases.T[::-1]:
            known = symbols < len(self.first) - 1
            symbols = np.where(known, symbols, 0)
            low, high = (self.first[symbols] + self.tree.rank(symbols, x) for x in (low, high))
            high = np.where(known, high, low)
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps backwards to a stored position, counting them."""
        at, positions, waiting = suffixes.copy(), np.zeros(len(suffixes), np.int64), np.arange(len(suffixes))
        for steps in range(self.SAMPLE):
            stored = self.n_sampled[at + 1] > self.n_sampled[at]
            positions[waiting[stored]] = self.positions[self.n_sampled[at[stored]]] + steps
            at, waiting = at[~stored], waiting[~stored]
            if not len(at):
                break
            symbols = self.tree.at(at)
            at = self.first[symbols] + self.tree.rank(symbols, at)
        return positions
