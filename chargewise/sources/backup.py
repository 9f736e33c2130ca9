"""Backing up landed runs to an object root as ``raw/<dataset>/<run_date>/<file>``, and restoring them.

Every landed page is written unchanged under its own path, and every
finished run gets one ``_manifest.json`` object with its totals, its fetched
segments and the list of its pages. Objects are written by the executors, in
parallel; a rerun or a retried task overwrites the same keys and never adds
others. Pages that an earlier, longer backup of a run left behind are not in
the newest list, and a restore ignores them. The job returns a report of the
objects written, which is stored once so the writes are not repeated by later
actions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.files import open_filesystem, qualified
from chargewise.functions.payload import SHAPE_INVALID, parse_pages
from chargewise.session import page_batches, ship_package
from chargewise.sources.landing import RUN_KEYS, manifest_totals
from chargewise.sources.store import PAGES_PER_FILE, publish

MANIFEST_NAME = "_manifest.json"
SEGMENT = ("struct<segment_id: bigint, source_url: string, first_page: bigint, pages: bigint, rows: bigint, "
           "ingested_at: string>")
MANIFEST_SCHEMA = ("dataset string, run_date string, source_url string, pages bigint, rows bigint, ingested_at string, "
                   f"segments array<{SEGMENT}>, objects array<struct<path: string, page_no: bigint>>")
REPORT_SCHEMA = "object_key string, dataset string, run_date string, kind string, bytes bigint"


def _writer(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(root)
        made_dirs: set[str] = set()
        for batch in batches:
            cols = batch.to_pydict()
            sizes = []
            for key, body in zip(cols["object_key"], cols["body"]):
                data = body.encode("utf-8")
                target = f"{base}/{key}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made_dirs:
                    filesystem.create_dir(parent, recursive=True)
                    made_dirs.add(parent)
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_pydict({
                "object_key": cols["object_key"], "dataset": cols["dataset"], "run_date": cols["run_date"],
                "kind": cols["kind"], "bytes": pa.array(sizes, pa.int64())})
    return write


def backup_objects(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """The objects a backup writes: every page, and one manifest per finished run."""
    page_objects = pages.select(F.col("path").alias("object_key"), "dataset", "run_date",
                                F.lit("page").alias("kind"), "body")
    # A run has one page for thousands of records, so the list of its pages stays short.
    objects = pages.groupBy(*RUN_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("path", F.col("page_no").cast("bigint").alias("page_no")))).alias("objects"))
    segments = manifests.groupBy(*RUN_KEYS).agg(F.sort_array(F.collect_list(F.struct(
        "segment_id", "source_url", "first_page", "pages", "rows", "ingested_at"))).alias("segments"))
    runs = manifest_totals(manifests).join(segments, RUN_KEYS).join(objects, RUN_KEYS, "left")
    body = F.to_json(F.struct(*RUN_KEYS, "source_url", "pages", "rows", "ingested_at", "segments", "objects"))
    manifest_objects = runs.select(
        F.concat(F.lit("raw/"), "dataset", F.lit("/"), "run_date", F.lit(f"/{MANIFEST_NAME}")).alias("object_key"),
        "dataset", "run_date", F.lit("manifest").alias("kind"), body.alias("body"))
    return page_objects.unionByName(manifest_objects)


def backup_landed_runs(pages: DataFrame, manifests: DataFrame, backup_root: str, report_path: str) -> DataFrame:
    """Write every landed page and run manifest below ``backup_root``; return the stored report."""
    ship_package(pages.sparkSession)
    report = backup_objects(pages, manifests).mapInArrow(
        _writer(qualified(pages.sparkSession, backup_root)), REPORT_SCHEMA)
    with page_batches(pages.sparkSession):
        return publish(report, report_path)


def _reader(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(root)
        for batch in batches:
            for row, path in enumerate(batch.column("path").to_pylist()):
                if filesystem.get_file_info(f"{base}/{path}").type != pafs.FileType.NotFound:
                    with filesystem.open_input_stream(f"{base}/{path}") as source:
                        body = source.read().decode("utf-8")
                    one = batch.slice(row, 1)
                    yield pa.RecordBatch.from_arrays([*one.columns, pa.array([body])], [*one.schema.names, "body"])
    return read


def _backed_up_runs(spark: SparkSession, root: str) -> DataFrame:
    """The manifest objects of a backup, found by listing its run folders (one per fetch)."""
    filesystem, base = open_filesystem(root)

    def folders(path: str) -> list[str]:
        found = filesystem.get_file_info(pafs.FileSelector(path, allow_not_found=True))
        return [f.path for f in found if f.type == pafs.FileType.Directory]

    keys = [(f"{run[len(base):].lstrip('/')}/{MANIFEST_NAME}",) for dataset in folders(f"{base}/raw")
            for run in folders(dataset)]
    objects = spark.createDataFrame(keys, "path string").mapInArrow(_reader(root), "path string, body string")
    return objects.select(F.from_json("body", MANIFEST_SCHEMA).alias("m")).select("m.*")


def restore_runs(spark: SparkSession, backup_root: str, landing_root: str) -> DataFrame:
    """Rebuild a landing zone at ``landing_root`` from a backup alone, and check it.

    Restores the pages listed by each run's manifest object, and the manifests.
    Returns one row per restored page, read back from the new landing zone.
    ``verified`` holds for all pages of a run when each is valid JSON and the
    numbers of pages and records equal the manifest's. A listed page that the
    backup has lost is left out, and its run is then not verified.
    """
    ship_package(spark)
    root = qualified(spark, backup_root)
    runs = publish(_backed_up_runs(spark, root), f"{landing_root}/backed_up_runs")
    listed = runs.select(*RUN_KEYS, F.explode("objects").alias("o")).select("o.path", *RUN_KEYS, "o.page_no")
    with page_batches(spark):
        pages = publish(listed.repartition(listed.count() // PAGES_PER_FILE + 1).mapInArrow(
            _reader(root), "path string, dataset string, run_date string, page_no bigint, body string"),
            f"{landing_root}/landed_pages.parquet")
        checked = publish(parse_pages(pages).select(
            "path", *RUN_KEYS, F.col("record_count").alias("records"), F.md5("body").alias("body_md5"),
            (F.col("shape") == SHAPE_INVALID).alias("bad")), f"{landing_root}/checked_pages")
    manifests = publish(runs.select(*RUN_KEYS, F.explode("segments").alias("s")).select(
        "s.segment_id", *RUN_KEYS, "s.source_url", "s.first_page", "s.pages", "s.rows", "s.ingested_at"),
        f"{landing_root}/landing_manifests.parquet")

    found = checked.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("found_pages"), F.sum("records").alias("found_rows"),
                                           F.max("bad").alias("any_bad"))
    verdicts = found.join(manifest_totals(manifests), RUN_KEYS).select(*RUN_KEYS, F.coalesce(
        ~F.col("any_bad") & (F.col("found_pages") == F.col("pages")) & (F.col("found_rows") == F.col("rows")),
        F.lit(False)).alias("verified"))
    return checked.join(verdicts, RUN_KEYS).select("path", *RUN_KEYS, "records", "body_md5", "verified")
