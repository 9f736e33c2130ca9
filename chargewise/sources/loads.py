"""Loading landed runs into the raw tables, which are stored by run.

A load takes one finished run (by default the newest with a manifest) and:

1. parses its pages once on the executors and stages the parsed pages as
   Parquet in a folder of its own, so later steps never parse JSON again;
2. reconciles the staged record count with the manifest total *before*
   touching the raw table: a run without a manifest, an unreadable page or a
   count mismatch leaves the table exactly as it was;
3. writes the run's rows where no reader looks yet, recounts them and fails if
   they differ;
4. commits the run, which replaces its earlier rows at once. Readers see the old
   run or the new one; a load that stopped midway leaves nothing to see, and a
   rerun leaves the run exactly once. Other runs keep their files.

Every row of a load carries one ``_loaded_at`` instant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.payload import (SHAPE_INVALID, explode_records, file_name, lower_keys, page_keys,
                                          parse_pages)
from chargewise.sources import store
from chargewise.sources.landing import discover_columns, latest_run, manifest_totals
from chargewise.tables import LINEAGE_COLUMNS


class ReconciliationError(RuntimeError):
    """A run's parsed or stored rows differ from its manifest total."""


@dataclass(frozen=True)
class LoadResult:
    dataset: str
    run_date: str
    manifest_rows: int | None
    parsed_rows: int | None
    loaded: bool
    stored_rows: int


def utc_now() -> str:
    """The load instant as ISO-8601 UTC text."""
    return dt.datetime.now(dt.UTC).isoformat()


def stage_run_pages(pages: DataFrame, dataset: str, run_date: str, stage_path: str) -> DataFrame:
    """Parse one run's pages once and store them, parsed, at ``stage_path``."""
    run_pages = pages.where((F.col("dataset") == dataset) & (F.col("run_date") == run_date))
    parsed = parse_pages(run_pages).select("path", "page_no", "shape", "records", "record_count",
                                           page_keys("records").alias("keys"))
    parsed.write.mode("overwrite").parquet(stage_path)
    return pages.sparkSession.read.parquet(stage_path)


def staged_counts(staged: DataFrame) -> tuple[int, int, int | None]:
    """(pages, unreadable pages, records) of a staged run; records null if any is unreadable."""
    row = staged.agg(F.count(F.lit(1)).alias("pages"),
                     F.count_if(F.col("shape") == SHAPE_INVALID).alias("invalid"),
                     F.sum("record_count").alias("records")).first()
    pages, invalid, records = row["pages"], row["invalid"], row["records"]
    return pages, invalid, (None if invalid or pages == 0 else int(records or 0))


def staged_to_raw_rows(staged: DataFrame, run_date: str, loaded_at: str,
                       leading_columns: list[str] | None = None) -> DataFrame:
    """Raw rows from staged pages: lower-cased key columns, then lineage.

    Columns already known (``leading_columns``) come first in their order;
    keys the run adds follow in order of first appearance.
    """
    records = explode_records(staged.select("path", "page_no", "records")).withColumn("record", lower_keys("record"))
    discovered = discover_columns(staged.select("page_no", "keys"))
    known = [c for c in (leading_columns or []) if c not in LINEAGE_COLUMNS]
    columns = known + [c for c in discovered if c not in known]
    return records.select(
        *[F.col("record")[c].alias(c) for c in columns],
        file_name("path").alias("_source_file"),
        F.lit(run_date).alias("_run_date"),
        F.lit(loaded_at).alias("_loaded_at"),
    )


def scan_run(pages: DataFrame, dataset: str, run_date: str, stage_path: str, loaded_at: str | None = None) -> DataFrame:
    """All-text raw rows of one landed run, with lower-cased columns and lineage.

    The pages are parsed once and stored at ``stage_path``; the columns and the
    rows both come from there. Columns are the union of the run's lower-cased
    keys in order of first appearance; a missing key or JSON null gives null.
    Fails when the run has no pages or a page is not valid JSON.
    """
    staged = stage_run_pages(pages, dataset, run_date, stage_path)
    n_pages, invalid, _ = staged_counts(staged)
    if n_pages == 0:
        raise FileNotFoundError(f"no landed pages for {dataset} run {run_date}")
    if invalid:
        raise ValueError(f"{dataset} run {run_date}: {invalid} landed pages are not valid JSON")
    return staged_to_raw_rows(staged, run_date, loaded_at or utc_now())


def raw_columns(spark: SparkSession, raw_path: str) -> list[str]:
    """The raw table's columns with lineage last, or [] when it does not exist yet."""
    if store.latest(spark, raw_path) is None:
        return []
    cols = store.read_raw(spark, raw_path).columns
    return [c for c in cols if c not in LINEAGE_COLUMNS] + LINEAGE_COLUMNS


def read_raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The whole raw table, source columns first and lineage last."""
    df = store.read_raw(spark, raw_path)
    return df.select(*[c for c in df.columns if c not in LINEAGE_COLUMNS], *LINEAGE_COLUMNS)


def load_run(pages: DataFrame, manifests: DataFrame, raw_path: str, dataset: str, work_dir: str,
             run_date: str | None = None, loaded_at: str | None = None, strict: bool = True) -> LoadResult:
    """Load one finished landed run into the raw table at ``raw_path``.

    ``run_date`` defaults to the newest finished run. With ``strict`` a run
    that cannot be loaded raises; otherwise the result says ``loaded=False``.
    In both cases a run that is not loaded leaves the raw table unchanged.
    """
    spark = pages.sparkSession
    if run_date is None:
        run_date = latest_run(manifests, dataset)
    totals = manifest_totals(manifests.where((F.col("dataset") == dataset) & (F.col("run_date") == run_date)))
    row = totals.first()
    manifest_rows = None if row is None else int(row["rows"])
    known = raw_columns(spark, raw_path)
    stored_before = (store.read_raw(spark, raw_path).where(F.col(store.RUN_COLUMN) == run_date).count() if known else 0)

    def refuse(reason: str, parsed: int | None) -> LoadResult:
        if strict:
            raise ReconciliationError(f"{dataset} run {run_date}: {reason}")
        return LoadResult(dataset, run_date, manifest_rows, parsed, False, stored_before)

    if manifest_rows is None and strict:
        return refuse("the run has no manifest", None)
    staged = stage_run_pages(pages, dataset, run_date, f"{work_dir}/staged/{dataset}/{run_date}")
    n_pages, invalid, parsed_rows = staged_counts(staged)
    if n_pages == 0:
        if strict:
            raise FileNotFoundError(f"no landed pages for {dataset} run {run_date}")
        return refuse("the run has no pages", None)
    if invalid:
        return refuse(f"{invalid} landed pages are not valid JSON", None)
    if manifest_rows is None:
        return refuse("the run has no manifest", parsed_rows)
    if parsed_rows != manifest_rows:
        return refuse(f"manifest says {manifest_rows} rows, pages hold {parsed_rows}", parsed_rows)

    rows = staged_to_raw_rows(staged, run_date, loaded_at or utc_now(), known)
    load = store.stage(rows, raw_path, store.RUN_COLUMN)
    stored = store.staged_rows(spark, raw_path, load)
    if stored != parsed_rows:
        raise ReconciliationError(f"{dataset} run {run_date}: stored {stored} rows, expected {parsed_rows}")
    store.commit(rows, raw_path, store.RUN_COLUMN, load, emptied=[run_date])
    return LoadResult(dataset, run_date, manifest_rows, parsed_rows, True, stored)


def initialize_raw_table(raw: DataFrame, raw_path: str) -> None:
    """Create a raw table at ``raw_path`` from existing raw rows; see :func:`store.adopt` for one that copies nothing."""
    store.write_raw(raw, raw_path)


def result_frame(spark: SparkSession, result: LoadResult) -> DataFrame:
    """A one-row DataFrame describing a load."""
    return spark.createDataFrame(
        [(result.dataset, result.run_date, result.manifest_rows, result.parsed_rows, result.loaded,
          result.stored_rows)],
        "dataset string, run_date string, manifest_rows bigint, parsed_rows bigint, loaded boolean, "
        "stored_rows bigint")
