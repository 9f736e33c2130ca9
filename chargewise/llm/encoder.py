"""Encoding texts with a tokenizer, remembering the ids of words seen before.

No token crosses certain places in a text: the end of a word or number, or the
step from punctuation to a letter. Texts are cut there, and each distinct cut
is encoded once and looked up afterwards. Encoding the cuts gives exactly the
ids of encoding the whole text, because every cut lies where the tokenizer
itself always splits; next to characters outside ASCII, whose kind bytes don't
tell, texts stay in one piece.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargewise.llm.ragged import take_runs
from chargewise.llm.words import text_bytes

# Cuts remembered by a worker. Beyond that, it forgets those it has not met for longest.
REMEMBERED = 1_000_000

_LETTER, _DIGIT, _SPACE, _APOSTROPHE, _OTHER, _WIDE = range(6)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[128:] = _WIDE
_KINDS[list(b" \t\n\v\f\r")] = _SPACE
_KINDS[ord("'")] = _APOSTROPHE
_KINDS[ord("0"):ord("9") + 1] = _DIGIT
_KINDS[ord("A"):ord("Z") + 1] = _KINDS[ord("a"):ord("z") + 1] = _LETTER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# From which kind to which kind of byte a token never reaches. An apostrophe may belong to the letters
# after it ('s, 't), and white space may belong to the word after it.
_CUTS = np.zeros((6, 6), bool)
for _left, _rights in {_LETTER: (_DIGIT, _SPACE, _APOSTROPHE, _OTHER), _DIGIT: (_LETTER, _SPACE, _APOSTROPHE, _OTHER),
                       _APOSTROPHE: (_DIGIT, _SPACE), _OTHER: (_LETTER, _DIGIT, _SPACE), _WIDE: (_SPACE,)}.items():
    _CUTS[_left, list(_rights)] = True


def _ends_in_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is white space outside ASCII."""
    last, second, third = (data[np.maximum(at - k, 0)].astype(np.int64) for k in (1, 2, 3))
    two, three = second << 8 | last, third << 16 | second << 8 | last
    general = (three >= 0xE28080) & (three <= 0xE2808A)
    return general | np.isin(two, [0xC285, 0xC2A0]) | np.isin(three, [0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F,
                                                                     0xE38080])


class TextEncoder:
    """Encodes texts with a tokenizer that splits words from digits, punctuation and white space.

    White space belongs to the following word for byte-level tokenizers; others
    drop it and lower-case letters first, so cuts are stored without it and in
    lower case.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        described = json.loads(tokenizer_json)
        self.drops_space = described["normalizer"] is not None
        special = described["added_tokens"][0]
        self.divider, self.divider_id = special["content"], special["id"]
        self.cuts = _CUTS.copy()
        self.cuts[_DIGIT, _DIGIT] = self.drops_space
        self.numbers: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.met = np.empty(0, np.int64)
        self.batches = 0

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, cuts: list[str]) -> None:
        """Encode new cuts, some thousands per call with a special token after each."""
        pieces, sizes = [self.ids], []
        for at in range(0, len(cuts), 4000):
            ids = self._encode(self.divider.join(cuts[at:at + 4000]) + self.divider)
            stops = np.flatnonzero(ids == self.divider_id)
            sizes.append(np.diff(stops, prepend=-1) - 1)
            pieces.append(ids[ids != self.divider_id])
        self.numbers.update(zip(cuts, range(len(self.numbers), len(self.numbers) + len(cuts))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate(pieces)
        self.met = np.concatenate([self.met, np.full(len(cuts), self.batches)])

    def _forget(self) -> None:
        """Keep the half of the cuts that was met most recently."""
        kept = np.sort(np.argsort(self.met, kind="stable")[len(self.met) // 2:])
        names = list(self.numbers)
        self.numbers = {names[k]: i for i, k in enumerate(kept.tolist())}
        self.ids, self.ends = take_runs(self.ids, self.ends, kept)
        self.met = self.met[kept]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All cuts of all texts, and the number of cuts before each text."""
        data, offsets = text_bytes(texts)
        kinds = _KINDS[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = self.cuts[kinds[:-1], kinds[1:]] if len(data) else False
        begins[offsets] = True
        if self.drops_space:
            solid = kinds != _SPACE
            begins[1:-1] |= ~solid[:-1]
            begins = begins[:-1] & solid
            before = np.concatenate([[0], np.cumsum(solid)])
            starts = np.flatnonzero(begins)
            counts = np.searchsorted(starts, offsets)
            starts, data = before[starts], _LOWER[data[solid]]
        else:
            wide = np.flatnonzero((kinds[:-1] == _WIDE) & (kinds[1:] == _SPACE)) + 1
            begins[wide[_ends_in_wide_space(data, wide)]] = False
            begins[offsets] = True
            starts = np.flatnonzero(begins[:-1])
            counts = np.searchsorted(starts, offsets)
        ends = np.append(starts, len(data)).astype(np.int64)
        cuts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return cuts, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts back to back, and the end of each text's ids. Null texts have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        if special.any():
            return self._encode_apart(texts, special)
        cuts, counts = self._cut(texts)
        coded = cuts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.batches += 1
        if len(self.numbers) > REMEMBERED:
            self._forget()
        new = [cut for cut in distinct if cut not in self.numbers]
        if new:
            self._learn(new)
        table = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        self.met[table] = self.batches
        ids, ends = take_runs(self.ids, self.ends, table[coded.indices.to_numpy()])
        return ids, ends[counts[1:]]

    def _encode_apart(self, texts: pa.Array, special: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`; texts that may spell special tokens are given to the tokenizer whole."""
        ids, ends = self.encode(pc.if_else(pa.array(special), "", texts))
        runs = np.split(ids, ends[:-1])
        for i in np.flatnonzero(special):
            runs[i] = self._encode(texts[i].as_py())
        return np.concatenate(runs), np.cumsum([len(run) for run in runs])


_ENCODERS: dict[int, TextEncoder] = {}


def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder; it stays for later tasks, with the words it has met."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]
