"""Fetching a paged JSON source into a dated landed run, in parallel.

A source is read with ``offset``/``size`` requests. The source never states a
total, so the end is learned from the data: the first empty page (not kept)
or short page (kept) ends the run. Pages are
fetched by Spark tasks in *waves* of consecutive page numbers; each wave is
stored once (so later actions never fetch again), the first stopping page is
found from the pages' counts, and anything past it, including errors from
offsets beyond the end, is discarded. Each task requests its pages one after
another and stops at the end or at an error, so the number of tasks bounds the
concurrent requests, which keeps the fetch within the source's rate limits, and
the requests past the end. Waves double in length, so a long run needs few.

Landing is a dynamic partition overwrite of the run's ``(dataset, run_date)``
partition of the landed-pages table, so a same-day rerun replaces the run
without leaving stale pages; the manifest is written last. A fetch that stops
midway keeps its stored waves, and :func:`ingest` with ``resume=True``
continues after the last stored wave instead of starting again.

The transport is any picklable callable ``(url, params) -> body text`` that
raises on failure; :class:`HttpTransport` is the default, with retries and
exponential backoff on rate limits and server errors.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.files import write_text
from chargewise.functions.payload import SHAPE_INVALID, count_records
from chargewise.session import apply_required_conf, page_batches, ship_package
from chargewise.sources.store import PAGES_PER_FILE, empty_partition

# Fetch tasks run in executor Python workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, dict], str]

# Statuses worth retrying: rate limiting and transient server errors.
RETRY_STATUSES = (429, 500, 502, 503, 504)


@dataclass(frozen=True)
class PagedSource:
    """A paged endpoint: dataset name, URL, page size and parameter names."""

    dataset: str
    url: str
    page_size: int
    offset_param: str = "offset"
    size_param: str = "size"

    def __post_init__(self):
        if not self.url:
            raise ValueError(f"dataset '{self.dataset}' has no source URL")
        if self.page_size <= 0:
            raise ValueError("page size must be positive")


@dataclass(frozen=True)
class HttpTransport:
    """GET with retries: ``retries`` attempts, backoff ``backoff * 2**attempt`` seconds."""

    retries: int = 5
    backoff: float = 1.0
    timeout: float = 60.0
    user_agent: str = "chargewise/0.1"

    def __call__(self, url: str, params: dict) -> str:
        full = f"{url}?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(full, headers={"User-Agent": self.user_agent})
        for attempt in range(self.retries + 1):
            wait = self.backoff * (2 ** attempt)
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return response.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if err.code not in RETRY_STATUSES or attempt == self.retries:
                    raise
                asked = err.headers.get("Retry-After", "") if err.headers else ""
                wait = max(wait, float(asked)) if asked.isdigit() else wait
            except (urllib.error.URLError, TimeoutError, ConnectionError, http.client.HTTPException):
                if attempt == self.retries:
                    raise
            time.sleep(wait)
        raise RuntimeError("unreachable")


FETCHED_SCHEMA = "page_no long, body string, error string"
# Pages that one task fetches in the longest waves: what a stopped fetch may have to repeat.
MOST_PAGES_PER_TASK = 128


def _is_full(body: str, page_size: int) -> bool:
    """Whether more pages can follow a page."""
    try:
        payload = json.loads(body)
    except ValueError:
        return False
    records = payload.get("results") if isinstance(payload, dict) else payload
    return isinstance(records, list) and len(records) == page_size


def _fetcher(source: PagedSource, transport: Transport):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_no in (n for batch in batches for n in batch.column("page_no").to_pylist()):
            params = {source.offset_param: page_no * source.page_size, source.size_param: source.page_size}
            body, error = None, None
            try:
                body = transport(source.url, params)
            except Exception as err:  # kept as data: an error past the end is discarded
                error = f"{type(err).__name__}: {err}"
            yield pa.RecordBatch.from_arrays(
                [pa.array([page_no], pa.int64()), pa.array([body], pa.string()), pa.array([error], pa.string())],
                names=["page_no", "body", "error"])
            if error is not None or not _is_full(body, source.page_size):
                return
    return fetch


def fetch_wave(spark: SparkSession, source: PagedSource, transport: Transport, first_page: int,
               tasks: int, pages_per_task: int = 1) -> DataFrame:
    """Fetch ``tasks * pages_per_task`` pages from ``first_page`` on; a task stops at its first page that isn't full."""
    numbers = spark.range(first_page, first_page + tasks * pages_per_task, 1, numPartitions=tasks).select(
        F.col("id").alias("page_no"))
    fetched = numbers.mapInArrow(_fetcher(source, transport), FETCHED_SCHEMA)
    # Shape and record count are computed once, as the wave is stored.
    counted = count_records(fetched.withColumn("_text", F.coalesce("body", F.lit("[]"))), body="_text")
    return counted.select("page_no", "body", "error", "shape", "record_count")


@dataclass(frozen=True)
class WaveSummary:
    """Where a stored wave ends the run or the next begins, or the first page that makes the fetch fail."""

    stop_page: int | None
    next_page: int = 0
    problem: str | None = None


def _wave_summary(stored: DataFrame, page_size: int) -> WaveSummary:
    """Scan a stored wave in page order: the first short or empty page ends the run.

    A failed request, unreadable body or oversized page before that point is
    a problem; anything after it is past the end and ignored. Pages after one
    that is missing are fetched again.
    """
    rows = sorted(stored.select("page_no", "error", "shape", "record_count").collect(), key=lambda r: r["page_no"])
    next_page = rows[0]["page_no"] if rows else 0
    for r in rows:
        if r["page_no"] > next_page:
            break
        if r["error"] is not None:
            return WaveSummary(None, r["page_no"], f"page {r['page_no']}: {r['error']}")
        if r["shape"] == SHAPE_INVALID:
            return WaveSummary(None, r["page_no"], f"page {r['page_no']} is not valid JSON")
        n = r["record_count"] or 0
        if n > page_size:
            return WaveSummary(None, r["page_no"],
                               f"page {r['page_no']} holds {n} records, more than the page size {page_size}")
        if n < page_size:
            return WaveSummary(r["page_no"])
        next_page = r["page_no"] + 1
    return WaveSummary(None, next_page)


def _newest_copies(waves: DataFrame) -> DataFrame:
    """Each page as fetched last; only page and wave numbers are compared and moved, not the bodies."""
    newest = waves.groupBy("page_no").agg(F.max("wave").alias("wave"))
    return waves.join(F.broadcast(newest), ["page_no", "wave"], "left_semi").drop("wave")


@dataclass
class IngestResult:
    dataset: str
    run_date: str
    pages: int
    rows: int
    attempt: str


def _attempt_dirs(spark: SparkSession, fetch_root: str) -> list[str]:
    """Stored fetch attempts of a run, oldest first (folder listing through Hadoop)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(fetch_root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(n for n in names if n.startswith("attempt="))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ingest(spark: SparkSession, source: PagedSource, landing_root: str, transport: Transport | None = None,
           run_date: str | None = None, wave_pages: int = 8,
           resume: bool = False) -> IngestResult:
    """Fetch ``source`` into the run ``run_date`` (default: today, UTC) under ``landing_root``.

    At most ``wave_pages`` requests run at a time.
    Writes ``landed_pages`` (partitioned by dataset and run date) and
    ``landing_manifests`` tables below ``landing_root``.
    """
    apply_required_conf(spark)
    ship_package(spark)
    transport = transport or HttpTransport()
    run_date = run_date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%d")
    fetch_root = f"{landing_root}/_fetching/{source.dataset}/{run_date}"
    attempts = _attempt_dirs(spark, fetch_root)
    pending = [a for a in attempts if not _exists(spark, f"{fetch_root}/{a}/_LANDED")]
    if resume and pending:
        attempt = pending[-1]
    else:
        attempt = f"attempt={dt.datetime.now(dt.UTC).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    attempt_dir = f"{fetch_root}/{attempt}"

    next_page, stop_page, pages_per_task = 0, None, 1
    if resume and _exists(spark, f"{attempt_dir}/waves"):
        summary = _wave_summary(_newest_copies(spark.read.parquet(f"{attempt_dir}/waves")), source.page_size)
        stop_page, next_page = summary.stop_page, summary.next_page

    while stop_page is None:
        wave_path = f"{attempt_dir}/waves/wave={next_page:08d}"
        wave = fetch_wave(spark, source, transport, next_page, wave_pages, pages_per_task)
        wave.write.mode("overwrite").option("maxRecordsPerFile", PAGES_PER_FILE).parquet(wave_path)
        summary = _wave_summary(spark.read.schema(wave.schema).parquet(wave_path), source.page_size)
        if summary.problem:
            raise RuntimeError(f"fetch of {source.dataset} stopped: {summary.problem}")
        stop_page, next_page = summary.stop_page, summary.next_page
        pages_per_task = min(2 * pages_per_task, MOST_PAGES_PER_TASK)

    # A resumed wave re-fetched after a failure supersedes the failed copy of its pages.
    kept = _newest_copies(spark.read.parquet(f"{attempt_dir}/waves")).where(
        (F.col("page_no") <= stop_page) & (F.col("record_count") > 0))
    summary = kept.agg(F.count(F.lit(1)).alias("pages"), F.sum("record_count").alias("rows")).first()
    pages, rows = int(summary["pages"]), int(summary["rows"] or 0)
    landed = kept.select(
        F.format_string(f"raw/{source.dataset}/{run_date}/page_%04d.json", F.col("page_no")).alias("path"),
        "page_no", "body", F.lit(source.dataset).alias("dataset"), F.lit(run_date).alias("run_date"))
    if pages:
        with page_batches(spark):
            (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("maxRecordsPerFile", PAGES_PER_FILE).partitionBy("dataset", "run_date")
             .parquet(f"{landing_root}/landed_pages"))
    else:
        empty_partition(landed, f"{landing_root}/landed_pages", {"dataset": source.dataset, "run_date": run_date})
    # One row of constants: a frame made from Python values would start Python workers for it.
    manifest = spark.range(0, 1, 1, 1).select(
        F.lit(zlib.crc32(f"{source.dataset}|{run_date}|{attempt}".encode())).cast("bigint").alias("segment_id"),
        F.lit(source.url).alias("source_url"), F.lit(0).cast("bigint").alias("first_page"),
        F.lit(pages).cast("bigint").alias("pages"), F.lit(rows).cast("bigint").alias("rows"),
        F.lit(dt.datetime.now(dt.UTC).isoformat()).alias("ingested_at"),
        F.lit(source.dataset).alias("dataset"), F.lit(run_date).alias("run_date"))
    (manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset", "run_date")
     .parquet(f"{landing_root}/landing_manifests"))
    write_text(spark, f"{attempt_dir}/_LANDED", json.dumps({"pages": pages, "rows": rows}))
    return IngestResult(source.dataset, run_date, pages, rows, attempt)
