"""Encoding texts into SentencePiece pieces and back.

A text becomes the sequence of pieces with the highest sum of log scores
(Viterbi over a unigram model). Blanks are part of pieces: in the vocabulary
``▁`` stands for one, and a text begins as if a blank came first. Bytes that no
piece covers are encoded one by one with the vocabulary's byte pieces, so
decoding returns exactly the text, a literal ``▁`` included.

No piece spans the start of a word or a line break, so each batch of texts is
cut there, and every distinct stretch is encoded once. All stretches are
searched together: pieces are found with a double-array trie, and best scores
are carried on position by position with array operations.

A vocabulary made by merging pairs has merge ranks instead of log scores.
Piece frequencies fall about as the inverse of their rank, which gives the
log scores used then.

Null texts have null pieces and decode to null; an empty text has no pieces.
Rows are encoded one by one, so repeated rows give equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.double_array import DoubleArray
from chargewise.llm.ragged import take_runs
from chargewise.llm.store import prepare
from chargewise.llm.words import text_bytes

BLANK, LINE_BREAK = 0x20, 0x0A
# How much less a byte piece is worth than the rarest piece.
BYTE_PENALTY = 10.0
BLOCK_BYTES = 1 << 18
PART_BYTES = 1 << 21


class Pieces:
    """A vocabulary with log scores: its normal pieces as bytes, and 256 byte pieces."""

    def __init__(self, pieces: list[bytes], ids: list[int], scores: list[float], byte_ids: list[int]):
        self.trie = DoubleArray(pieces)
        self.ids = np.array([*ids, *byte_ids], np.int32)
        self.scores = np.array([*scores, *[min(scores) - BYTE_PENALTY] * 256])
        self.first_byte = len(pieces)
        spelled = dict(zip([*ids, *byte_ids], [*pieces, *(bytes([b]) for b in range(256))]))
        texts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([0, *map(len, texts)])

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model file with byte pieces."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        normal = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                           or model.is_unused(i))]
        scores = [model.get_score(i) for i in normal]
        if all(score == int(score) for score in scores):
            scores = [-np.log(2.0 - score) - np.log(np.log(len(scores))) for score in scores]
        return cls([model.id_to_piece(i).replace("▁", " ").encode() for i in normal], normal, scores,
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text."""
        raw, offsets = text_bytes(texts)
        # Every text that isn't empty gets a leading blank.
        filled = offsets[:-1][np.diff(offsets) > 0]
        raw = np.insert(raw, filled, BLANK)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        cut = np.zeros(len(raw), bool)
        blank, line = raw == BLANK, raw == LINE_BREAK
        cut[1:] = (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts, len(raw))
        stretches = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)),
                                                                           pa.py_buffer(raw)])
        coded = stretches.dictionary_encode()
        ids, id_ends = take_runs(*self._best_in_blocks(coded.dictionary), coded.indices.to_numpy())
        bounds = id_ends[np.searchsorted(starts, offsets)]
        mask = texts.is_null() if texts.null_count else None
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids), mask=mask)

    def _best_in_blocks(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of all stretches, searched a block at a time to bound the memory used."""
        _, offsets = text_bytes(stretches)
        cuts = np.unique(np.searchsorted(offsets, [*range(0, int(offsets[-1]), BLOCK_BYTES), int(offsets[-1])]))
        if not len(stretches):
            return self._best(stretches)
        parts = [self._best(stretches[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        sizes = np.concatenate([np.diff(ends) for _, ends in parts])
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])

    def _best(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of each stretch, back to back, and where each stretch's end."""
        data, offsets = text_bytes(stretches)
        sizes = np.diff(offsets)
        longest = int(sizes.max(initial=0))
        stretch = np.repeat(np.arange(len(sizes)), sizes)
        depth = np.arange(len(data)) - offsets[stretch]
        # First all first bytes, then all second bytes, ...: a step of the search is one slice.
        order = np.argsort(depth.astype(np.uint16 if longest < 1 << 16 else np.int64), kind="stable")
        depth, stretch = depth[order], stretch[order]
        found = [(order + stretch, depth, data[order] + np.int32(self.first_byte), 1)]
        for size, (which, keys) in enumerate(self.trie.matches(data, order, offsets[stretch + 1]), 1):
            if len(which):
                found.append((order[which] + stretch[which], depth[which], keys, size))
        steps = [(nodes, np.searchsorted(depths, np.arange(longest + 1)).tolist(), keys, size)
                 for nodes, depths, keys, size in found]

        best = np.full(len(data) + len(sizes), -np.inf)
        best[offsets[:-1] + np.arange(len(sizes))] = 0
        piece, back = np.zeros(len(best), np.int32), np.zeros(len(best), np.int32)
        for level in range(longest):
            for nodes, cuts, keys, size in steps:
                if cuts[level] < cuts[level + 1]:
                    part = slice(cuts[level], cuts[level + 1])
                    score = best[nodes[part]] + self.scores[keys[part]]
                    to = nodes[part] + size
                    better = score > best[to]
                    to = to[better]
                    best[to], piece[to], back[to] = score[better], keys[part][better], size

        node = offsets[1:] + np.arange(len(sizes))
        begin = node - sizes
        open_ends, chosen = np.arange(len(sizes)), []
        counts = np.zeros(len(sizes), np.int64)
        while len(open_ends):
            open_ends = open_ends[node[open_ends] > begin[open_ends]]
            chosen.append((open_ends, piece[node[open_ends]]))
            counts[open_ends] += 1
            node[open_ends] -= back[node[open_ends]]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(ends[-1], np.int32)
        for step, (which, keys) in enumerate(chosen, 1):
            ids[ends[which + 1] - step] = self.ids[keys]
        return ids, ends

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of piece ids."""
        offsets = ids.offsets.to_numpy()
        data, ends = take_runs(self.bytes, self.ends, ids.flatten().to_numpy())
        bounds = ends[offsets - offsets[0]]
        keep = np.ones(len(data), bool)
        keep[bounds[:-1][np.diff(bounds) > 0]] = False
        bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int64)),
                                                                    pa.py_buffer(data[keep])]).cast(pa.string())
        return pa.compute.if_else(ids.is_valid(), texts, None) if ids.null_count else texts


def _parts(batch: pa.RecordBatch, source: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``PART_BYTES``: the search needs many times the memory of its texts."""
    rows = max(1, batch.num_rows * PART_BYTES // max(PART_BYTES, batch.column(source).nbytes))
    return (batch.slice(first, rows) for first in range(0, batch.num_rows, rows))


def _apply(pieces, source: str, targets: dict[str, str]):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole, source)):
            columns = [batch.column(source)]
            for work in targets.values():
                columns.append(getattr(pieces.value, work)(columns[-1]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns[1:]], ["row", *targets])
    return apply


_KINDS = {"encode": "array<int>", "decode": "string"}


def _map(df: DataFrame, keep: list[str], model_file: str, source: str, targets: dict[str, str]) -> DataFrame:
    """Add the column each step of ``targets`` makes from the column before it."""
    spark = df.sparkSession
    prepare(spark)
    asked = df.select(F.struct(*keep).alias("row"), source)
    pieces = spark.sparkContext.broadcast(Pieces.load(model_file))
    made = ", ".join(f"{name} {_KINDS[work]}" for name, work in targets.items())
    return asked.mapInArrow(_apply(pieces, source, targets), f"row {asked.schema['row'].dataType.simpleString()}, {made}")


def encode_texts(docs: DataFrame, model_file: str, keep: list[str]) -> DataFrame:
    """Encode ``text``: returns ``row`` (a struct of the columns in ``keep``) and ``piece_ids``."""
    return _map(docs, keep, model_file, "text", {"piece_ids": "encode"})


def decode_pieces(encoded: DataFrame, model_file: str, keep: list[str]) -> DataFrame:
    """Decode ``piece_ids``: returns ``row`` (a struct of the columns in ``keep``) and ``text``."""
    return _map(encoded, keep, model_file, "piece_ids", {"text": "decode"})


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``(doc_id, piece_ids, n_pieces, text, exact)``: the pieces, the text they
    decode to and whether that is the text they came from.
    """
    asked = docs.select("doc_id", "text", F.crc32(F.col("text").cast("binary")).alias("crc"))
    decoded = _map(asked, ["doc_id", "crc"], model_file, "text", {"piece_ids": "encode", "text": "decode"})
    crc = F.crc32(F.col("text").cast("binary"))
    return decoded.select("row.doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "text",
                          crc.eqNullSafe(F.col("row.crc")).alias("exact"))
