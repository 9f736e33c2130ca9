"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own so that it can be
read alone. Of pages with the same payload only the one with the largest id
stores it; the others are revisit records that name it and keep its size and
digest. The index sorts all captures by a key that begins with the reversed
host (``com,example)/path``), so a site's captures lie together. Keys are
packed into compressed blocks, and a directory at the end of each index file
holds the first key and place of every block.

A capture is found by binary search for the file, for the block in its
directory and for the key in its block; then just the record's bytes are read.
Tables of finished files are written last, so files of lost or repeated tasks
are never read.

A null payload is empty, a null URL has an empty key and no target header.
Rows with the same id and URL are one capture to the index: each of them reads
the first one back.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.files import open_filesystem, qualified
from chargewise.llm import urls
from chargewise.llm.store import prepare
from chargewise.session import fresh_dir

# Archived bytes that one task reads back.
TASK_BYTES = 8 << 20
BLOCK_CAPTURES = 500
OPEN_FILES = 64
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key() -> Column:
    """Sort key of a page: reversed host, path and query, then the page id."""
    reverse_host = F.array_join(F.reverse(F.split(urls.host("url"), r"\.")), ",")
    address = F.concat(reverse_host, F.lit(")"), urls.path("url"), urls.rest("url"))
    # Blanks and line breaks separate an index line's fields.
    return F.concat(F.regexp_replace(address, r"[\x00-\x20]", "+"), F.lit(" "),
                    F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0"))


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    kind = "response" if refers_to is None else "revisit"
    headers = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict[str, object]:
    """Type, payload size and digest of a record, and the page a revisit refers to."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, _ = rest.partition(b"\r\n\r\n")
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    if headers["WARC-Type"] == "revisit":
        return {"payload_bytes": size, "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                "record_type": "revisit", "refers_to": int(headers["WARC-Refers-To"][len("<urn:page:"):-1])}
    payload = rest[len(http) + 4:int(headers["Content-Length"])]
    return {"payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response", "refers_to": None}


def _write_archives(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(folder)
        out, name, at = None, f"{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            if batch.num_rows and out is None:
                filesystem.create_dir(base, recursive=True)
                out = filesystem.open_output_stream(f"{base}/{name}", compression=None)
            places = []
            for key, page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                code = base64.b32encode(bytes.fromhex(digest)).decode()
                packed = gzip.compress(_record(page_id, url, html.encode(), code, refers_to, date), 1, mtime=0)
                out.write(packed)
                places.append({"key": key, "file": name, "at": at, "size": len(packed)})
                at += len(packed)
            yield pa.RecordBatch.from_pylist(places, schema=pa.schema(
                [("key", pa.string()), ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64())]))
        if out is not None:
            out.close()
    return write


def _write_index(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(folder)
        name, out, directory, lines, at = f"{uuid.uuid4().hex}.cdx", None, [], [], 0

        def close_block() -> None:
            nonlocal at, lines
            packed = zlib.compress("\n".join(lines).encode())
            directory.append((" ".join(lines[0].split(" ")[:2]), at, len(packed)))
            out.write(packed)
            at, lines = at + len(packed), []

        for batch in batches:
            if batch.num_rows and out is None:
                filesystem.create_dir(base, recursive=True)
                out = filesystem.open_output_stream(f"{base}/{name}", compression=None)
            for capture in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(" ".join(map(str, capture)))
                if len(lines) == BLOCK_CAPTURES:
                    close_block()
        if out is not None:
            if lines:
                close_block()
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "index_file": [name]})
    return write


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives with an index below ``folder``.

    Payloads of at least ``min_bytes`` are stored once; smaller ones with every page.
    """
    spark = pages.sparkSession
    prepare(spark)
    html = F.coalesce("html", F.lit(""))
    digested = pages.select(capture_key().alias("key"), "page_id", "url", html.alias("html"),
                            F.sha1(html.cast("binary")).alias("digest"))
    kept = digested.groupBy("digest").agg(F.max("page_id").alias("response"))
    refers_to = F.when((F.octet_length("html") >= min_bytes) & (F.col("response") != F.col("page_id")), F.col("response"))
    records = digested.join(kept, "digest").select("key", "page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records.mapInArrow(_write_archives(qualified(spark, f"{folder}/archives"), date),
                       "key string, file string, at long, size long").write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures").repartitionByRange("key").sortWithinPartitions("key")
    captures.mapInArrow(_write_index(qualified(spark, f"{folder}/index")),
                        "first_key string, index_file string").write.parquet(f"{folder}/index_files")


class CaptureIndex:
    """Looks up captures; blocks, directories and archives stay open while neighbours are asked for."""

    def __init__(self, folder: str, files: list[tuple[str, str]]):
        self.filesystem, self.base = open_filesystem(folder)
        self.first_keys, self.names = [key for key, _ in files], [name for _, name in files]
        self.archives: dict[str, pa.NativeFile] = {}
        self.index_name = self.index = self.directory = self.block_at = self.keys = self.places = None

    def _open_index(self, name: str) -> None:
        self.index = self.filesystem.open_input_file(f"{self.base}/index/{name}")
        end = self.index.size() - 8
        size = int.from_bytes(self.index.read_at(8, end), "little")
        self.directory = json.loads(zlib.decompress(self.index.read_at(size, end - size)))
        self.index_name, self.block_at = name, None

    def find(self, key: str) -> tuple[str, int, int] | None:
        """Archive, position and size of the record with ``key``."""
        # Equal keys may begin in the file or block before.
        name = self.names[max(bisect_right(self.first_keys, key) - 1, 0)]
        if name != self.index_name:
            self._open_index(name)
        _, at, size = self.directory[max(bisect_right(self.directory, key, key=lambda entry: entry[0]) - 1, 0)]
        if at != self.block_at:
            lines = [line.rsplit(" ", 3) for line in zlib.decompress(self.index.read_at(size, at)).decode().split("\n")]
            self.keys, self.places, self.block_at = [line[0] for line in lines], lines, at
        row = bisect_left(self.keys, key)
        if row == len(self.keys) or self.keys[row] != key:
            return None
        _, file, start, length = self.places[row]
        return file, int(start), int(length)

    def read(self, file: str, at: int, size: int) -> bytes:
        """One record, read by its range of bytes."""
        if file not in self.archives:
            if len(self.archives) >= OPEN_FILES:
                self.archives.pop(next(iter(self.archives))).close()
            self.archives[file] = self.filesystem.open_input_file(f"{self.base}/archives/{file}")
        return gzip.decompress(self.archives[file].read_at(size, at))


def _look_up(folder: str, files: list[tuple[str, str]]):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, files)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            found = []
            for key, page_id in zip(*(c.to_pylist() for c in batch.columns)):
                place = index.find(key)
                if place:
                    found.append({"page_id": page_id, **parse_record(index.read(*place))})
            yield pa.RecordBatch.from_pylist(found, schema=schema)
    return look_up


def read_captures(pages: DataFrame, folder: str) -> DataFrame:
    """Look up ``pages`` (``page_id``, ``url``) in the archives below ``folder``; absent ones give no row.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.
    """
    spark = pages.sparkSession
    prepare(spark)
    # One short row per index file, whose number is that of the writing tasks.
    files = sorted((r["first_key"], r["index_file"]) for r in spark.read.parquet(f"{folder}/index_files").collect())
    # Addresses are short, but each one fetches a page: the archives' size decides how many tasks share the work.
    archived = spark.read.parquet(f"{folder}/captures").agg(F.sum("size")).first()[0] or 0
    wanted = pages.select(capture_key().alias("key"), "page_id").repartitionByRange(
        archived // TASK_BYTES + 1, "key").sortWithinPartitions("key")
    return wanted.mapInArrow(_look_up(qualified(spark, folder), files), "page_id long, payload_bytes long, "
                             "payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives below the cluster's shared folder and read every page back."""
    folder = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_captures(pages, folder)
