"""A full-text index over word numbers, searched backwards from a phrase's last word.

The index holds the last column of the sorted rotations of a text (its
Burrows-Wheeler transform) as a wavelet matrix. How often a symbol occurs
before a row then takes one look-up per bit, and a phrase of k words is found
in k steps, whatever the length of the text. Positions are kept for every
sixteenth place only; other occurrences walk back to the next kept one.
Every operation works on arrays, so many phrases are searched at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in sorted order, by doubling the compared length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - length] = rank[length:] + 1
        keys = rank * (n + 2) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == n - 1 or length >= n:
            return order
        length *= 2


class FmIndex:
    """Index of a text of numbers below ``symbols`` that ends with its only 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        for bit in reversed(range(max(int(symbols - 1).bit_length(), 1))):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.sampled = order % SAMPLE_STEP == 0
        self.samples_before = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]
        self.size = len(text)

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` in the last column above ``row``."""
        low, high = np.zeros(len(row), np.int64), row
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low, high = (np.where(one, zeros + ones[x], x - ones[x]) for x in (low, high))
        return high - low

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase (rows of a padded matrix)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(phrases.shape[1]):
            going = np.flatnonzero((lengths > step) & (high > low))
            if not len(going):
                break
            symbol = phrases[going, lengths[going] - 1 - step]
            low[going] = self.before[symbol] + self._rank(symbol, low[going])
            high[going] = self.before[symbol] + self._rank(symbol, high[going])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``."""
        positions, steps = np.empty(len(rows), np.int64), np.zeros(len(rows), np.int64)
        walking, rows = np.arange(len(rows)), rows.copy()
        while len(walking):
            done = self.sampled[rows]
            at = walking[done]
            positions[at] = self.samples[self.samples_before[rows[done]]] + steps[at]
            walking, rows = walking[~done], rows[~done]
            symbol = self._symbol(rows)
            rows = self.before[symbol] + self._rank(symbol, rows)
            steps[walking] += 1
        return positions

    def _symbol(self, rows: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(rows), np.int64)
        for bit, ones, zeros in self.levels:
            one = ones[rows + 1] > ones[rows]
            symbol += one.astype(np.int64) << bit
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
        return symbol
