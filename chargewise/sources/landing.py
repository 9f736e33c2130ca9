"""The landing zone: fetched pages and the manifests of finished fetches.

``landed_pages`` holds one row per fetched page file (``path``, ``dataset``,
``run_date``, ``page_no``, ``body``); ``landing_manifests`` one row per fetched
segment of a run. A run is *finished* when it has at least one manifest row;
its page and row totals are the sums over its segments. Only finished runs
are ever loaded, however new an unfinished one is.

Page bodies are parsed on the executors with Spark's JSON functions (see
:mod:`chargewise.functions.payload`); the driver only ever sees run keys,
column names and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.payload import (SHAPE_INVALID, explode_records, lower_keys, page_keys,
                                          parse_pages, records_or_fail)
from chargewise.operators.latest import latest_per_key
from chargewise.tables import LINEAGE_COLUMNS, PAGE_SIZES

RUN_KEYS = ["dataset", "run_date"]


def manifest_totals(manifests: DataFrame) -> DataFrame:
    """One row per finished run: summed pages and rows, first source and last fetch time."""
    return manifests.groupBy(*RUN_KEYS).agg(
        F.sum("pages").cast("bigint").alias("pages"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("source_url").alias("source_url"),
        F.max("ingested_at").alias("ingested_at"),
    )


def select_latest_runs(manifests: DataFrame) -> DataFrame:
    """Per dataset, the newest finished run with its manifest totals."""
    totals = manifest_totals(manifests).select(*RUN_KEYS, "pages", "rows")
    return latest_per_key(totals, ["dataset"], ["run_date"])


SELECT_LATEST_RUNS_SQL = """
SELECT dataset, run_date, CAST(sum(pages) AS BIGINT) AS pages, CAST(sum("rows") AS BIGINT) AS "rows"
FROM landing_manifests m
WHERE run_date = (SELECT max(run_date) FROM landing_manifests x WHERE x.dataset = m.dataset)
GROUP BY dataset, run_date
"""


def latest_run(manifests: DataFrame, dataset: str) -> str:
    """The newest finished run of ``dataset``; an error if it has none."""
    row = manifests.where(F.col("dataset") == dataset).agg(F.max("run_date")).first()
    if row is None or row[0] is None:
        raise FileNotFoundError(f"no finished run of dataset '{dataset}'")
    return row[0]


def finished(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """Pages of runs that have a manifest, with the run's ``_segments`` count."""
    runs = manifests.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("_segments"))
    return pages.join(runs, RUN_KEYS, "inner")


def unwrap_page_payloads(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """One row per record of every finished run's pages, keys as sent.

    A body that is not valid JSON fails the job. The failure condition reads
    the run's segment count from the manifest side, so the optimizer cannot
    evaluate it below the join, on pages of unfinished runs.
    """
    parsed = parse_pages(finished(pages, manifests))
    checked = parsed.select(
        "path", "dataset", "run_date", "page_no",
        records_or_fail("records", (F.col("shape") == SHAPE_INVALID) & (F.col("_segments") > 0),
                        F.concat(F.lit("landed page is not valid JSON: "), F.col("path"))).alias("records"))
    return explode_records(checked)


def landed_run_manifest(pages: DataFrame) -> DataFrame:
    """Page and record totals per landed run, recomputed from the pages."""
    parsed = parse_pages(pages)
    return parsed.groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).alias("pages"),
        F.when(F.count_if(F.col("shape") == SHAPE_INVALID) == 0, F.sum("record_count")).cast("bigint")
        .alias("rows"),
    )


# Record count of a page body in SQL: array elements, or 'results' elements of an object.
_SQL_PAGE_RECORDS = """CASE WHEN NOT json_valid(body) THEN NULL
     WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)
     WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
          THEN json_array_length(body, '$.results')
     ELSE 0 END"""

LANDED_RUN_MANIFEST_SQL = f"""
SELECT dataset, run_date, CAST(count(*) AS BIGINT) AS pages,
       CAST(CASE WHEN count(*) = count(n) THEN sum(n) END AS BIGINT) AS "rows"
FROM (SELECT dataset, run_date, {_SQL_PAGE_RECORDS} AS n FROM landed_pages)
GROUP BY dataset, run_date
"""


def landed_rows(pages: DataFrame) -> DataFrame:
    """Records per landed run; null when any of its pages is not valid JSON."""
    return landed_run_manifest(pages).select(*RUN_KEYS, F.col("rows").alias("landed_rows"))


def reconcile_run_counts(manifests: DataFrame, pages: DataFrame, raw_counts: DataFrame) -> DataFrame:
    """Manifest totals beside rows stored in the raw tables and records still landed.

    ``raw_counts`` has ``dataset, run_date, loaded_rows`` for the stored runs.
    """
    totals = manifest_totals(manifests).select(*RUN_KEYS, F.col("rows").alias("manifest_rows"))
    out = (totals.join(raw_counts, RUN_KEYS, "left")
           .join(landed_rows(pages), RUN_KEYS, "left")
           .withColumn("loaded_rows", F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")))
    matches = F.coalesce(
        F.when(F.col("loaded_rows") > 0, F.col("loaded_rows") == F.col("manifest_rows"))
        .otherwise(F.col("landed_rows") == F.col("manifest_rows")), F.lit(False))
    return out.select(*RUN_KEYS, "manifest_rows", "loaded_rows", "landed_rows", matches.alias("matches"))


def raw_run_counts(raw_inpatient: DataFrame, raw_info: DataFrame) -> DataFrame:
    """Stored rows per dataset and run of the two raw tables."""
    def counts(df, dataset):
        return df.groupBy(F.col("_run_date").alias("run_date")).agg(F.count(F.lit(1)).alias("loaded_rows")) \
            .select(F.lit(dataset).alias("dataset"), "run_date", "loaded_rows")
    return counts(raw_inpatient, "inpatient").unionByName(counts(raw_info, "hospital_info"))


RECONCILE_RUN_COUNTS_SQL = f"""
WITH t AS (SELECT dataset, run_date, CAST(sum("rows") AS BIGINT) AS manifest_rows
           FROM landing_manifests GROUP BY dataset, run_date),
l AS (SELECT 'inpatient' AS dataset, _run_date AS run_date, count(*) AS n FROM raw_inpatient_charges GROUP BY _run_date
      UNION ALL
      SELECT 'hospital_info', _run_date, count(*) FROM raw_hospital_info GROUP BY _run_date),
p AS (SELECT dataset, run_date, CASE WHEN count(*) = count(n) THEN sum(n) END AS landed
      FROM (SELECT dataset, run_date, {_SQL_PAGE_RECORDS} AS n FROM landed_pages) GROUP BY dataset, run_date)
SELECT t.dataset, t.run_date, t.manifest_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS loaded_rows,
       CAST(p.landed AS BIGINT) AS landed_rows,
       coalesce(CASE WHEN coalesce(l.n, 0) > 0 THEN l.n = t.manifest_rows ELSE p.landed = t.manifest_rows END,
                FALSE) AS matches
FROM t LEFT JOIN l ON t.dataset = l.dataset AND t.run_date = l.run_date
LEFT JOIN p ON t.dataset = p.dataset AND t.run_date = p.run_date
"""


def _page_size(dataset_col):
    expr = None
    for name, size in PAGE_SIZES.items():
        expr = (F.when(dataset_col == name, F.lit(size)) if expr is None
                else expr.when(dataset_col == name, F.lit(size)))
    return expr


def landed_page_audit(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per landed page: shape, record count, key spread, oversize and run status."""
    parsed = parse_pages(pages)
    keys = page_keys("records")
    runs = manifests.select(*RUN_KEYS).distinct().withColumn("finished", F.lit(True))
    audited = parsed.select(
        "path", "dataset", "run_date", "page_no", "shape",
        F.col("record_count").cast("int").alias("records"),
        F.size(keys).cast("int").alias("distinct_keys"),
    ).withColumn("distinct_keys", F.when(F.col("shape") != SHAPE_INVALID, F.col("distinct_keys")))
    oversized = F.coalesce(F.col("records") > _page_size(F.col("dataset")), F.lit(False))
    return (audited.withColumn("oversized", oversized)
            .join(runs, RUN_KEYS, "left")
            .withColumn("finished", F.coalesce("finished", F.lit(False)))
            .select("path", "dataset", "run_date", "page_no", "shape", "records", "distinct_keys", "oversized",
                    "finished"))


LANDED_PAGE_AUDIT_SQL = f"""
WITH p AS (
    SELECT path, dataset, run_date, page_no, body,
           CASE WHEN NOT json_valid(body) THEN 'invalid'
                WHEN json_type(body) = 'ARRAY' THEN 'array'
                WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' THEN 'wrapped'
                ELSE 'other' END AS shape,
           CAST({_SQL_PAGE_RECORDS} AS INTEGER) AS records
    FROM landed_pages
),
elems AS (
    SELECT path, unnest(CASE WHEN shape = 'array' THEN CAST(body AS JSON[])
                             WHEN shape = 'wrapped' THEN CAST(json_extract(body, '$.results') AS JSON[]) END) AS e
    FROM p WHERE shape IN ('array', 'wrapped')
),
k AS (
    SELECT path, count(DISTINCT lower(key)) AS n
    FROM (SELECT path, unnest(json_keys(e)) AS key FROM elems WHERE json_type(e) = 'OBJECT')
    GROUP BY path
)
SELECT p.path, p.dataset, p.run_date, p.page_no, p.shape, p.records,
       CAST(CASE WHEN p.shape = 'invalid' THEN NULL ELSE coalesce(k.n, 0) END AS INTEGER) AS distinct_keys,
       coalesce(p.records > CASE p.dataset WHEN 'inpatient' THEN 5000 WHEN 'hospital_info' THEN 500 END, FALSE)
           AS oversized,
       EXISTS (SELECT 1 FROM landing_manifests m WHERE m.dataset = p.dataset AND m.run_date = p.run_date)
           AS finished
FROM p LEFT JOIN k ON p.path = k.path
"""


def manifest_page_inventory(manifests: DataFrame, pages: DataFrame, raw_inpatient: DataFrame,
                            raw_info: DataFrame) -> DataFrame:
    """For every page a manifest counts: loaded, still landed, or to be fetched again."""
    keys = [*RUN_KEYS, "page_no"]
    counted = (manifests.where("pages > 0")
               .select(*RUN_KEYS, F.explode(F.expr("sequence(first_page, first_page + pages - 1)")).alias("page_no"))
               .distinct())
    number = F.regexp_extract("_source_file", r"^page_0*([0-9]+)\.json\z", 1).try_cast("bigint")

    def loaded(raw: DataFrame, dataset: str) -> DataFrame:
        per_file = raw.groupBy("_run_date", "_source_file").agg(F.count(F.lit(1)).alias("n"))
        return per_file.select(F.lit(dataset).alias("dataset"), F.col("_run_date").alias("run_date"),
                               number.alias("page_no"), "n")

    rows = (loaded(raw_inpatient, "inpatient").unionByName(loaded(raw_info, "hospital_info"))
            .groupBy(*keys).agg(F.sum("n").alias("loaded_rows")))
    landed = pages.select(*RUN_KEYS, F.col("page_no").cast("bigint").alias("page_no")).distinct()
    found = (counted.join(rows, keys, "left").join(landed.withColumn("landed", F.lit(True)), keys, "left")
             .select(*keys, (F.col("page_no") * _page_size(F.col("dataset"))).cast("bigint").alias("request_offset"),
                     F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
                     F.coalesce("landed", F.lit(False)).alias("landed")))
    return found.withColumn("refetch", (F.col("loaded_rows") == 0) & ~F.col("landed"))


MANIFEST_PAGE_INVENTORY_SQL = r"""
WITH counted AS (
    SELECT DISTINCT dataset, run_date, unnest(range(first_page, first_page + pages)) AS page_no FROM landing_manifests
),
files AS (
    SELECT 'inpatient' AS dataset, _run_date AS run_date, _source_file AS f FROM raw_inpatient_charges
    UNION ALL SELECT 'hospital_info', _run_date, _source_file FROM raw_hospital_info
),
loaded AS (
    SELECT dataset, run_date, TRY_CAST(regexp_extract(f, '^page_([0-9]+)\.json$', 1) AS BIGINT) AS page_no, count(*) AS n
    FROM files GROUP BY ALL
)
SELECT c.dataset, c.run_date, c.page_no,
       c.page_no * CASE c.dataset WHEN 'inpatient' THEN 5000 WHEN 'hospital_info' THEN 500 END AS request_offset,
       CAST(coalesce(l.n, 0) AS BIGINT) AS loaded_rows, p.page_no IS NOT NULL AS landed,
       l.n IS NULL AND p.page_no IS NULL AS refetch
FROM counted c LEFT JOIN loaded l USING (dataset, run_date, page_no)
LEFT JOIN (SELECT DISTINCT dataset, run_date, page_no FROM landed_pages) p USING (dataset, run_date, page_no)
"""


def record_rows(pages: DataFrame) -> DataFrame:
    """Records of valid pages with lower-cased keys: run keys, page, position, record."""
    parsed = parse_pages(pages).select("path", *RUN_KEYS, "page_no", "records")
    return explode_records(parsed).withColumn("record", lower_keys("record"))


def record_identity(record) -> F.Column:
    """Exact text identity of a record map: its sorted entries as JSON."""
    return F.to_json(F.array_sort(F.map_entries(record)))


def page_overlap_detection(pages: DataFrame) -> DataFrame:
    """Pages whose records repeat records of the previous page of the same run."""
    records = record_rows(pages).select(*RUN_KEYS, "page_no", record_identity(F.col("record")).alias("_id"))
    # Each record is sent once as a record of its own page and once as a record
    # "before" the next page, so one parse and one shuffle find every repeat.
    sides = F.array(
        F.struct(F.col("page_no").alias("page"), F.lit(1).alias("own"), F.lit(0).alias("before")),
        F.struct((F.col("page_no") + 1).alias("page"), F.lit(0).alias("own"), F.lit(1).alias("before")))
    both = records.select(*RUN_KEYS, "_id", F.explode_outer(sides).alias("_s"))
    per_record = both.groupBy(*RUN_KEYS, F.col("_s.page").alias("page_no"), "_id").agg(
        F.sum("_s.own").alias("_own"), F.max("_s.before").alias("_before"))
    repeated = per_record.where((F.col("_before") == 1) & (F.col("_own") > 0))
    return repeated.groupBy(*RUN_KEYS, "page_no").agg(F.sum("_own").cast("bigint").alias("repeated"))


def raw_schema_drift(pages: DataFrame, reference_columns: dict[str, list[str]]) -> DataFrame:
    """Source fields that landed runs add, or raw-table columns they no longer send.

    ``reference_columns`` maps a dataset to its raw table's columns.
    """
    spark = pages.sparkSession
    records = record_rows(pages)
    keyed = records.select(*RUN_KEYS, F.explode(F.array_distinct(F.map_keys("record"))).alias("column_name"))
    present = keyed.groupBy(*RUN_KEYS, "column_name").agg(F.count(F.lit(1)).alias("records"))
    ref = spark.createDataFrame(
        [(ds, c) for ds, cols in reference_columns.items() for c in cols if c not in LINEAGE_COLUMNS],
        "dataset string, column_name string")
    added = present.join(ref, ["dataset", "column_name"], "left_anti").withColumn("change", F.lit("added"))
    runs = pages.select(*RUN_KEYS).distinct()
    expected = runs.join(ref, "dataset")
    missing = (expected.join(present, [*RUN_KEYS, "column_name"], "left_anti")
               .withColumn("change", F.lit("missing")).withColumn("records", F.lit(0).cast("bigint")))
    cols = ["dataset", "run_date", "column_name", "change", "records"]
    return added.select(*cols).unionByName(missing.select(*cols))


def discover_columns(page_key_lists: DataFrame) -> list[str]:
    """Distinct keys in order of first appearance, from per-page key lists.

    ``page_key_lists`` has ``page_no`` and ``keys`` (each page's distinct keys
    in order of first appearance, see :func:`page_keys`); only these short
    lists are shuffled, not one row per record and key.
    """
    # The outer form keeps the optimizer from inferring a filter on the key lists and
    # pushing it, with the page parse it depends on, below the scan's own filters.
    keys = (page_key_lists.select("page_no", F.posexplode_outer("keys").alias("key_pos", "key"))
            .where(F.col("key").isNotNull()))
    first = keys.groupBy("key").agg(F.min(F.struct("page_no", "key_pos")).alias("first"))
    return [r["key"] for r in first.orderBy("first").collect()]
