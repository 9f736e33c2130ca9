"""Tokenised documents in Arrow stream files of equal-length sequences.

A file is an Arrow stream of record batches with three columns: ``ids``, a
fixed-size list of token ids; ``mask``, a fixed-size list that is true for
real tokens and false for padding; and ``documents``, the documents that
begin in the sequence, each with its id and offset. Lists of fixed size lie
back to back in a file, so a memory-mapped file gives any sequence as a view
of the mapped bytes, without reading or copying the rest.

Documents are written in ascending order of their ids: the table is range
partitioned, every task writes one file, and a table of the finished files
(the manifest) is written last. Readers follow the manifest, so files left by
a lost or repeated task are never read.

A null text is an empty document, which still has its end token. Rows with the
same id all appear, one after the other; rows without an id come first.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargewise.files import open_filesystem, qualified
from chargewise.llm.encoder import worker_encoder
from chargewise.llm.store import prepare
from chargewise.session import fresh_dir

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256

_DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())]))


class SequenceWriter:
    """Packs documents into equal-length sequences and writes them as an Arrow stream."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("documents", _DOCUMENTS)])
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.doc_ids: list[pa.Array] = []
        self.starts: list[np.ndarray] = []
        self.pending = self.tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        """Append documents, whose tokens begin at ``starts`` in ``ids``."""
        self.ids.append(ids)
        self.doc_ids.append(doc_ids)
        self.starts.append(starts + self.pending)
        self.pending += len(ids)
        self.tokens += len(ids)
        if self.pending >= self.length * BATCH_SEQUENCES:
            self._flush(self.pending // self.length)

    def _flush(self, rows: int) -> None:
        ids, starts = np.concatenate(self.ids), np.concatenate(self.starts)
        doc_ids = pa.concat_arrays(self.doc_ids)
        size = rows * self.length
        full = np.zeros(size, self.id_type.to_pandas_dtype())
        full[:min(size, len(ids))] = ids[:size]
        done = int(np.searchsorted(starts, size))
        rows_of = np.searchsorted(starts[:done], np.arange(rows + 1) * self.length).astype(np.int32)
        documents = pa.StructArray.from_arrays([doc_ids[:done], pa.array((starts[:done] % self.length).astype(np.int32))],
                                               fields=list(_DOCUMENTS.value_type))
        self.stream.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(full), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(ids)), self.length),
            pa.ListArray.from_arrays(pa.array(rows_of), documents)], schema=self.schema))
        self.ids, self.starts, self.doc_ids = [ids[size:]], [starts[done:] - size], [doc_ids[done:]]
        self.pending = max(len(ids) - size, 0)

    def close(self) -> None:
        if self.pending:
            self._flush(-(-self.pending // self.length))
        self.stream.close()


def _write(folder: str, tokenizer_json: str, end_id: int, length: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = writer = first = None
        filesystem, base = open_filesystem(folder)
        path = f"{base}/{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                encoder = worker_encoder(tokenizer_json)
                filesystem.create_dir(base, recursive=True)
                sink = filesystem.open_output_stream(path)
                small = encoder.tokenizer.get_vocab_size() <= 1 << 16
                writer = SequenceWriter(sink, length, pa.uint16() if small else pa.uint32())
                first = batch.column("doc_id")[:1]
            ids, ends = encoder.encode(batch.column("text"))
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
            writer.add(batch.column("doc_id"), ids, np.concatenate([[0], ends[:-1]]))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_arrays([pa.array([path.rsplit("/", 1)[1]]), first, pa.array([writer.tokens])],
                                             ["file", "first_id", "tokens"])
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      length: int = SEQUENCE_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``), each closed by ``end_id``, into files below ``folder``."""
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write = _write(qualified(spark, f"{folder}/sequences"), tokenizer_json, end_id, length)
    ordered.mapInArrow(write, "file string, first_id long, tokens long").write.parquet(f"{folder}/manifest")


def open_sequences(path: str) -> pa.Table:
    """A token file as a table over its mapped bytes: slicing a row copies nothing."""
    filesystem, inner = open_filesystem(path)
    return pa.ipc.open_stream(filesystem.open_input_file(inner)).read_all()


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(folder)
        for file, start in ((f, s) for b in batches for f, s in zip(b.column("file").to_pylist(),
                                                                  b.column("start").to_pylist())):
            with filesystem.open_input_file(f"{base}/{file}") as source:
                yield from _documents(pa.ipc.open_stream(source), start)
    return read


def _documents(stream: pa.RecordBatchReader, start: int) -> Iterator[pa.RecordBatch]:
    """One row per document; a document that runs on into later batches is carried over."""
    def rows(ids: pa.Array, starts: list[int], sizes: list[int], checks: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                                           pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    last, size, check = None, 0, 0
    for batch in stream:
        ids, documents = batch.column("ids"), batch.column("documents")
        length = ids.type.list_size
        real = int(pc.sum(batch.column("mask").flatten()).as_py())
        tokens = ids.flatten().to_numpy()[:real].astype("<u4")
        begun = documents.flatten()
        row = np.repeat(np.arange(batch.num_rows), np.diff(documents.offsets.to_numpy()))
        cuts = (row * length + begun.field("offset").to_numpy()).tolist() + [real]
        if last is not None:
            size, check = size + cuts[0], zlib.crc32(tokens[:cuts[0]], check)
        if not len(begun):
            continue
        sizes = [b - a for a, b in zip(cuts, cuts[1:])]
        checks = [zlib.crc32(tokens[a:b]) for a, b in zip(cuts, cuts[1:])]
        done = begun.field("doc_id")
        # The batch's last document may go on: it is held back until the next one begins.
        if last is not None:
            done, sizes, checks = pa.concat_arrays([last, done]), [size, *sizes], [check, *checks]
        starts = (start + np.cumsum([0, *sizes[:-1]])).tolist()
        last, size, check, start = done[-1:], sizes[-1], checks[-1], starts[-1]
        yield rows(done[:-1], starts[:-1], sizes[:-1], checks[:-1])
    if last is not None:
        yield rows(last, [start], [size], [check])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files below ``folder``.

    Returns ``(doc_id, start, n_tokens, ids_crc32)``: the tokens of all documents
    before it, its own with the end token, and the checksum of its ids as
    little-endian 32-bit integers.
    """
    prepare(spark)
    files = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition("file").mapInArrow(_read(qualified(spark, f"{folder}/sequences")),
                                                 "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenise_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files below the cluster's shared folder and read them back."""
    folder = fresh_dir(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer_path, end_id)
    return read_token_files(docs.sparkSession, folder)
