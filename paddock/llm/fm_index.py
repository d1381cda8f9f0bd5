"""A full-text index in minute space (FM-index) over a sequence of small integers, in numpy.

All searches take arrays, so many phrases are looked up at once.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank and access on a sequence of integers below ``2**bits``, one bit vector per level."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []  # ones before each position, and the number of zeros
        for bit in range(bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((np.concatenate([[0], np.cumsum(one)]), bit, int(len(one) - one.sum())))
            values = np.concatenate([values[~one], values[one]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value occurs before each position."""
        begin = np.zeros_like(end)
        for ones, bit, zeros in self.levels:
            one = (value >> bit & 1).astype(bool)
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - begin

    def access(self, at: np.ndarray) -> np.ndarray:
        value = np.zeros_like(at)
        for ones, bit, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            value |= one.astype(at.dtype) << bit
            at = np.where(one, zeros + ones[at], at - ones[at])
        return value


class FMIndex:
    """Index of ``text``, whose zeros are separators that no phrase holds."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.concatenate([text, [0]]).astype(np.int64)
        order = _suffix_order(text)
        last = text[order - 1]
        self.symbols = int(text.max()) + 1
        self.ranks = WaveletMatrix(last, max(1, (self.symbols - 1).bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.symbols))])
        kept = (order % sample == 0) | (last == 0)  # no step leads across a separator
        self.sampled, self.positions = np.cumsum(kept) - 1, order[kept]
        self.kept = kept

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each row of ``phrases``, found from its last symbol on."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.kept))
        for symbol in phrases.T[::-1]:
            known = symbol < self.symbols
            symbol = np.where(known, symbol, 0)
            low = self.before[symbol] + self.ranks.rank(symbol, low)
            high = np.where(known, self.before[symbol] + self.ranks.rank(symbol, high), low)
        return low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Positions in the text: walk back to a sampled suffix and add the steps taken."""
        steps, found, todo = 0, np.zeros_like(suffix), np.arange(len(suffix))
        while len(todo):
            done = self.kept[suffix]
            found[todo[done]] = self.positions[self.sampled[suffix[done]]] + steps
            todo, suffix, steps = todo[~done], suffix[~done], steps + 1
            symbol = self.ranks.access(suffix)
            suffix = self.before[symbol] + self.ranks.rank(symbol, suffix)
        return found


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling; every separator counts as a symbol of its own, so no comparison crosses one."""
    zero = text == 0
    rank = np.where(zero, np.cumsum(zero) - 1, text + zero.sum())
    length, n = 1, len(text)
    while True:
        follow = np.zeros(n, np.int64)
        follow[:max(n - length, 0)] = rank[length:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + follow
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[order[-1]] == n - 1:
            return order
        rank, length = new, length * 2
