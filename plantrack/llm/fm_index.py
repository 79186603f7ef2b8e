"""A full-text index over a shard of texts given as numbers: count and locate many phrases at once.

The texts' suffixes are sorted once. The symbol before each suffix, in that order, goes into
a wavelet matrix, whose ranks extend a phrase backwards by one symbol at a time. Positions
are kept for every eighth suffix only; others are found by stepping back to the next one.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length.

    Zeros end a text: each differs from all others, so no comparison runs past one.
    """
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum())).astype(np.int64)
    length = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - length)] = rank[length:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        fresh = np.empty(n, np.int64)
        changes = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)]) if n else np.empty(0, np.int64)
        fresh[order] = changes
        if not n or changes[-1] == n - 1:
            return order
        rank, length = fresh, length * 2


class WaveletMatrix:
    """Ranks of symbols in a sequence: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.shifts = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for shift in self.shifts:
            bits = (symbols >> shift) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]).astype(np.int32))
            self.zeros.append(int(len(bits) - bits.sum()))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.first = self._down(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros):
            up = ones[at]
            at = np.where((symbol >> shift) & 1, zeros + up, at - up)
        return at

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self._down(symbol, before) - self.first[symbol]

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbol = np.zeros(len(at), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            up = ones[at]
            bit = ones[at + 1] - up
            symbol = symbol * 2 + bit
            at = np.where(bit, zeros + up, at - up)
        return symbol, at - self.first[symbol]


class FmIndex:
    """Index of ``symbols``: numbers from 1 to ``largest``, with a 0 after each text."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = sorted_suffixes(symbols)
        self.size = len(symbols)
        self.ranks = WaveletMatrix(symbols[order - 1].astype(np.int64), largest)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        # The first symbol of a text is always kept, so stepping back never leaves a text.
        kept = (order % SAMPLE_EVERY == 0) | (symbols[order - 1] == 0)
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase numbers, positions)`` of all occurrences of all phrases.

        Row ``i`` of ``phrases`` holds a phrase in its first ``lengths[i]`` columns.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((lengths > column) & (low < high))
            symbol = phrases[live, column]
            low[live] = self.smaller[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.ranks.rank(symbol, high[live])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        at = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        found, steps = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        walking = np.arange(len(at))
        while len(walking):
            done = self.kept[at[walking] + 1] > self.kept[at[walking]]
            there = walking[done]
            found[there] = self.positions[self.kept[at[there]]] + steps[there]
            walking = walking[~done]
            symbol, rank = self.ranks.symbol_and_rank(at[walking])
            at[walking] = self.smaller[symbol] + rank
            steps[walking] += 1
        return phrase, found
