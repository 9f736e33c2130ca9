"""Words of whole texts as arrays of hashes, computed column-wise with numpy.

A column of texts lies in memory as one run of UTF-8 bytes. Words are found by
a table that says for each byte value whether it belongs to a word (all
separators here are ASCII, so a byte decides), and hashed 64 bits wide from
running sums over the bytes. Nothing is done per word in Python, and the
memory needed beyond the texts is bounded by blocks of a few megabytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Every ASCII character that is neither a digit nor a letter.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (each input bit flips about half of the output bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of a column of texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``d`` owns the
    words from ``bounds[d]`` up to ``bounds[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word."""
        out = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(self.starts):
            origin = self.starts[first]
            last = max(int(np.searchsorted(self.ends, origin + _BLOCK, "right")), first + 1)
            codes = _BYTE_CODES[self.data[origin:self.ends[last - 1]]]
            if len(codes) > len(_POWERS):
                powers, inverse = _powers(_BASE, len(codes)), _powers(_INVERSE, len(codes))
            else:
                powers, inverse = _POWERS[:len(codes)], _INVERSE_POWERS
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes * powers, out=sums[1:])
            at, to = self.starts[first:last] - origin, self.ends[first:last] - origin
            out[first:last] = (sums[to] - sums[at]) * inverse[at]
            first = last
        return mix(out)

    def strings(self) -> pa.Array:
        """The words themselves, back to back in one column."""
        steps = np.zeros(len(self.data) + 1, np.int8)
        steps[self.starts] += 1
        steps[self.ends] -= 1
        letters = np.ascontiguousarray(self.data[np.cumsum(steps[:-1], dtype=np.int8).astype(bool)])
        offsets = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])

    def text_of_word(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


_POWERS = _powers(_BASE, _BLOCK + 1)
_INVERSE_POWERS = _powers(_INVERSE, _BLOCK + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them (nulls are empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, separators: bytes = SPACES) -> Words:
    """The words of each text: runs of bytes outside ``separators``, with A-Z lower-cased."""
    raw, offsets = text_bytes(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    letters = inside[raw]
    begins, stops = letters.copy(), letters.copy()
    begins[1:] &= ~letters[:-1]
    stops[:-1] &= ~letters[1:]
    # A text's end closes its last word even when the next text starts with a letter.
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = letters[edges]
    stops[edges - 1] = letters[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(lower[raw], starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets), offsets)
