"""Sorted numbers in little more than two bits each, beyond their low bits.

Elias-Fano coding splits n sorted numbers into low bits, stored as they are,
and high parts, stored as a row of bits: for every possible high part a 0 ends
the run of 1s of the numbers that have it. A number is looked up by finding
the 0 before its high part and comparing low bits from there, which touches a
few bytes of a memory-mapped list. All look-ups here take sorted arrays.
"""

from __future__ import annotations

import numpy as np


_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint8)
# For each byte value, the places of its ones from the lowest on.
_PLACES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1,
                     kind="stable").astype(np.uint8)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    bits = np.empty((len(values), width), np.uint8)
    for k in range(width):
        bits[:, k] = (values >> np.uint64(k)) & np.uint64(1)
    # Eight spare bytes let every value be read as one 64-bit word.
    return np.concatenate([np.packbits(bits.ravel(), bitorder="little"), np.zeros(9, np.uint8)])


class SortedNumbers:
    """A sorted list of unsigned 64-bit numbers over arrays that may be memory-mapped."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.count, self.width, self.low, self.high, self.zeros = count, width, low, high, zeros

    @classmethod
    def build(cls, values: np.ndarray) -> SortedNumbers:
        top = int(values[-1]) if len(values) else 0
        width = min(max((top // max(len(values), 1)).bit_length() - 1, 0), 56)
        low = _pack(values & np.uint64((1 << width) - 1), width)
        high = (values >> np.uint64(width)).astype(np.int64)
        bits = np.zeros(-(-(len(values) + (top >> width) + 1) // 64) * 64, np.uint8)
        bits[high + np.arange(len(values))] = 1
        zeros = np.concatenate([[0], np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])
        return cls(len(values), width, low, np.packbits(bits, bitorder="little"), zeros.astype(np.int64))

    def arrays(self) -> dict[str, np.ndarray]:
        return {"low": self.low, "high": self.high, "zeros": self.zeros}

    def _select(self, k: np.ndarray, one: bool) -> np.ndarray:
        """Position of the bit number ``k`` (from 0) among the ones or the zeros."""
        before = np.arange(len(self.zeros)) * 64 - self.zeros if one else self.zeros
        word = np.minimum(np.searchsorted(before, k, "right") - 1, len(self.high) // 8 - 1)
        data = self.high.reshape(-1, 8)[word]
        if not one:
            data = ~data
        passed = np.cumsum(_ONES[data], axis=1, dtype=np.uint8)
        left = (k - before[word]).astype(np.uint8)
        byte = np.minimum((passed <= left[:, None]).sum(axis=1), 7)
        row = np.arange(len(k))
        value = data[row, byte]
        return word * 64 + byte * 8 + _PLACES[value, np.minimum(left - passed[row, byte] + _ONES[value], 7)]

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.width
        words = np.lib.stride_tricks.as_strided(self.low.view(), (len(self.low) - 8, 8), (1, 1))[at >> 3]
        return (words.view("<u8").ravel() >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at positions ``i``."""
        return ((self._select(i, True) - i).astype(np.uint64) << np.uint64(self.width)) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of each value, -1 where it is missing."""
        found = np.full(len(values), -1, np.int64)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        going = np.flatnonzero(high < int(self.zeros[-1])) if self.count else np.empty(0, np.int64)
        parts = high[going]
        begin = np.where(parts > 0, self._select(np.maximum(parts - 1, 0), False) + 1, 0) - parts
        end = self._select(parts, False) - parts
        wanted = values[going] & np.uint64((1 << self.width) - 1)
        while len(going):
            open_ = begin < end
            going, begin, end, wanted = going[open_], begin[open_], end[open_], wanted[open_]
            middle = (begin + end) // 2
            low = self._low(middle)
            found[going[low == wanted]] = middle[low == wanted]
            below = low < wanted
            begin, end = np.where(below, middle + 1, begin), np.where(below, end, middle)
            end = np.where(low == wanted, begin, end)
        return found
