"""Packing documents into training sequences so that similar documents meet.

Each document's tokens become a vector of a few numbers: every token has a
random direction, and rarer tokens count for more. A Hilbert curve through the
space of these vectors gives each document a key. Documents sorted by their
keys have similar neighbours, and neighbours share sequences.

The sorted tokens are cut every ``length`` tokens, so sequences are full. What
is left at the end of a sorted range is cut into sequences whose lengths are
powers of two, so nothing is padded. Ranges are sorted and cut independently;
a hot group of equal documents is spread over ranges by a row number.

A null text is an empty document, which still has its end token. Rows with a
null or repeated ``doc_id`` are packed like any others, and other columns are
ignored. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.encoder import worker_encoder
from chargewise.llm.store import prepare, stored
from chargewise.llm.words import mix

SEQUENCE_TOKENS = 2048
DIMENSIONS = 4
# Cells along each dimension, as a power of two; all dimensions together fit into a 64-bit key.
CELL_BITS = 15


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position of each row of ``cells`` (coordinates below ``2 ** bits``) along a Hilbert curve."""
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level & 1).astype(bool)
            # In the upper half the first axis is mirrored, in the lower half both axes change places.
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[i] = axis ^ swap
            axes[0] = axes[0] ^ np.where(upper, low, swap)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turned) >> level & 1
    return keys


def _token_directions(size: int) -> np.ndarray:
    """A random direction for each token, longer for later ids, which vocabularies give to rarer tokens."""
    numbers = np.arange(1, size * DIMENSIONS + 1, dtype=np.uint64).reshape(size, DIMENSIONS)
    signs = mix(numbers * np.uint64(0x9E3779B97F4A7C15)) / 2.0 ** 63 - 1
    return (signs * np.log(np.arange(2, size + 2))[:, None]).astype(np.float32)


def _encode(tokenizer_json: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        directions = _token_directions(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, ends = encoder.encode(batch.column("text"))
            ids = np.insert(ids, ends, end_id).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(ends, prepend=0)
            sums = np.stack([np.add.reduceat(column[ids], ends - sizes) for column in directions.T.copy()], 1)
            place = (sums / np.sqrt(sizes)[:, None]).astype(np.float64)
            small = ids.astype("<u2") if len(directions) <= 1 << 16 else ids
            width = small.itemsize
            bounds = np.append(0, ends * width).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.arange(row, row + len(ends))),
                pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(small)]),
                *(pa.array(axis) for axis in place.T)], ["doc_id", "row", "ids", *_AXES])
            row += len(ends)
    return encode


_AXES = [f"axis_{i}" for i in range(DIMENSIONS)]


def _curve_key(centre: list[float], spread: list[float]):
    """A function that turns vectors into curve keys, with about equally many documents in each slice of an axis."""
    normal = NormalDist()
    steps = np.array([normal.inv_cdf(i / 1024) for i in range(1, 1024)])
    shares = np.arange(1, 1024) / 1024

    @F.pandas_udf("long")
    def key(axes: pd.DataFrame) -> pd.Series:
        scaled = (axes.to_numpy() - np.array(centre)) / np.array(spread)
        cells = np.interp(scaled, steps, shares, 0, 1) * ((1 << CELL_BITS) - 1)
        return pd.Series(hilbert_keys(cells, CELL_BITS))
    return key


def _sequence_ends(total: int, length: int, last: bool) -> np.ndarray:
    """Where sequences end in a run of ``total`` tokens; the rest is divided only if it is the ``last`` run."""
    full, rest = divmod(total, length)
    ends = np.arange(1, full + 1) * length
    if last:
        powers = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
        ends = np.append(ends, full * length + np.cumsum(powers, dtype=np.int64))
    return ends


class _Packer:
    """Cuts documents arriving in order into pieces of sequences."""

    def __init__(self, length: int, first_sequence: int, width: int):
        self.length, self.sequence, self.width = length, first_sequence, width
        # Parts of documents not yet packed: each one's document, tokens, first token here, and the tokens.
        self.docs = pa.array([], pa.int64())
        self.totals = self.starts = self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, f"<u{width}")

    def add(self, docs: pa.Array, ids: pa.Array) -> pa.RecordBatch:
        bounds = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1] // self.width
        sizes = np.diff(bounds).astype(np.int64)
        tokens = np.frombuffer(ids.buffers()[2], self.ids.dtype, bounds[-1] - bounds[0], int(bounds[0]) * self.width)
        self.docs = pa.concat_arrays([self.docs, docs])
        self.totals, self.sizes = np.append(self.totals, sizes), np.append(self.sizes, sizes)
        self.starts = np.append(self.starts, np.zeros(len(sizes), np.int64))
        self.ids = np.append(self.ids, tokens)
        return self.pack()

    def pack(self, last: bool = False) -> pa.RecordBatch:
        """Pieces of all sequences that are complete; of all tokens, if these are the ``last``."""
        ends = _sequence_ends(len(self.ids), self.length, last)
        packed = int(ends[-1]) if len(ends) else 0
        part_ends = np.cumsum(self.sizes)
        cuts = np.union1d(part_ends[part_ends < packed], np.append(0, ends)).astype(np.int64)
        begins, sizes = cuts[:-1], np.diff(cuts)
        part = np.searchsorted(part_ends, begins, "right")
        sequence = np.searchsorted(ends, begins, "right")
        begun = part_ends - self.sizes
        wide = self.ids[:packed].astype("<u4")
        checks = [zlib.crc32(wide[a:b]) for a, b in zip(begins.tolist(), cuts[1:].tolist())]
        columns = {
            "doc_id": self.docs.take(pa.array(part)), "start": self.starts[part] + begins - begun[part], "length": sizes,
            "ids_crc32": np.array(checks, np.int64), "doc_tokens": self.totals[part],
            "sequence_id": self.sequence + sequence, "offset": begins - np.append(0, ends)[sequence],
            "ids": pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer((cuts * self.width).astype(np.int32)), pa.py_buffer(self.ids[:packed])]),
        }
        self.sequence += len(ends)
        open_part = int(np.searchsorted(part_ends, packed, "right"))
        used = np.maximum(packed - begun[open_part:], 0)
        self.docs, self.totals = self.docs[open_part:], self.totals[open_part:]
        self.starts, self.sizes = self.starts[open_part:] + used, self.sizes[open_part:] - used
        self.ids = self.ids[packed:]
        return pa.RecordBatch.from_pydict(columns)


def _pack(length: int, width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 33, width)
        for batch in batches:
            yield packer.add(batch.column("doc_id"), batch.column("ids"))
        yield packer.pack(last=True)
    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``), each closed by ``end_id``, into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the
    document before the piece), ``length``, ``ids_crc32`` (checksum of its ids as
    little-endian 32-bit integers), ``doc_tokens``, the ``sequence_id`` and
    ``offset`` where it lies, and ``ids`` (little-endian, two bytes each where
    the vocabulary allows, else four).
    """
    prepare(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    from tokenizers import Tokenizer
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    encoded = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encode(tokenizer_json, end_id),
        "doc_id long, row long, ids binary, " + ", ".join(f"{axis} double" for axis in _AXES)), "encoded")
    shape = encoded.agg(*(F.avg(axis) for axis in _AXES), *(F.stddev_pop(axis) for axis in _AXES)).first()
    centre, spread = [m or 0.0 for m in shape[:DIMENSIONS]], [s or 1.0 for s in shape[DIMENSIONS:]]
    along = encoded.select("doc_id", "row", "ids", _curve_key(centre, spread)(F.struct(*_AXES)).alias("key"))
    ordered = along.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    return ordered.select("doc_id", "ids").mapInArrow(
        _pack(length, width), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                              "offset long, ids binary")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and its ``ids``, joined from their pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
