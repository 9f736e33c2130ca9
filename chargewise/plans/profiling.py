"""Profiles of the raw tables: sanity counts, repeated keys, column gaps, drift.

These run on the all-text raw tables before staging, so they never fail on a
malformed value; text is compared exactly (case and blanks matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.plans.staging import INPATIENT_SOURCE_COLUMNS

ROWS_PER_TASK = 100_000
# Up to this many parts, Spark writes shuffled rows straight to files instead of sorting them in memory.
MOST_PARTS = 200

RAW_INPATIENT_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS hospitals,
       CAST(count(DISTINCT drg_cd) AS BIGINT) AS drgs,
       min(_run_date) AS first_run_date, max(_run_date) AS last_run_date
FROM raw_inpatient_charges
"""


def raw_inpatient_profile(raw_inpatient: DataFrame) -> DataFrame:
    """Rows, distinct hospitals and procedure groups, first and last run."""
    return raw_inpatient.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("rndrng_prvdr_ccn").alias("hospitals"),
        F.count_distinct("drg_cd").alias("drgs"),
        F.min("_run_date").alias("first_run_date"),
        F.max("_run_date").alias("last_run_date"),
    )


def approx_raw_profile(raw_inpatient: DataFrame, lg_buckets: int = 16) -> DataFrame:
    """The raw profile with distinct counts from HyperLogLog sketches, for very large tables.

    Sketches of few values keep them as they are, so small counts are exact.
    Row count and first and last run stay exact; they are cheap aggregates.
    """
    def distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_buckets)).cast("double")

    return raw_inpatient.agg(
        F.count(F.lit(1)).alias("total_rows"),
        distinct("rndrng_prvdr_ccn").alias("hospitals"),
        distinct("drg_cd").alias("drgs"),
        F.min("_run_date").alias("first_run_date"),
        F.max("_run_date").alias("last_run_date"),
    )


RAW_DUPLICATE_KEYS_SQL = """
SELECT rndrng_prvdr_ccn, drg_cd, _run_date, CAST(count(*) AS BIGINT) AS row_count
FROM raw_inpatient_charges
GROUP BY rndrng_prvdr_ccn, drg_cd, _run_date
HAVING count(*) > 1
"""


def raw_duplicate_keys(raw_inpatient: DataFrame) -> DataFrame:
    """(hospital, procedure group, run) keys stored more than once; null keys group too."""
    return (raw_inpatient.groupBy("rndrng_prvdr_ccn", "drg_cd", "_run_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def duplicate_keys_sample(raw_inpatient: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` repeated (hospital, procedure group, run) keys in key order.

    The quick look of the post-load sanity check; the sort makes the sample
    repeatable, and Spark keeps only ``rows`` per partition before merging.
    """
    keys = ["rndrng_prvdr_ccn", "drg_cd", "_run_date"]
    return raw_duplicate_keys(raw_inpatient).orderBy(*[F.asc_nulls_first(k) for k in keys]).limit(rows)


DUPLICATE_KEYS_SAMPLE_SQL = RAW_DUPLICATE_KEYS_SQL.rstrip() + """
ORDER BY rndrng_prvdr_ccn NULLS FIRST, drg_cd NULLS FIRST, _run_date NULLS FIRST
LIMIT 10
"""

DEDUPE_RAW_INPATIENT_SQL = "SELECT DISTINCT * FROM raw_inpatient_charges"


def dedupe_raw_inpatient(raw_inpatient: DataFrame) -> DataFrame:
    """One copy of each fully identical raw row, lineage included.

    Rows are dealt out by value before any are compared. Comparing them where
    they are read would hold all rows of an input file split, which is many
    times larger in memory than on disk.
    """
    parts = min(raw_inpatient.count() // ROWS_PER_TASK + 1, MOST_PARTS)
    return raw_inpatient.repartition(parts, *raw_inpatient.columns).distinct()


def column_null_profile(raw: DataFrame, table_name: str, run_col: str = "_run_date") -> DataFrame:
    """Per run and column: rows, nulls, blank values and distinct non-null values.

    The columns are unpivoted into (run, column, value) rows so that one
    aggregation, partially combined before the shuffle, covers every column.
    """
    columns = [c for c in raw.columns if c != run_col]
    cells = raw.select(
        F.col(run_col).alias("run_date"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in columns])).alias("_cell"))
    value = F.col("_cell.value")
    profile = cells.groupBy("run_date", F.col("_cell.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(value.isNotNull() & value.rlike(r"^\s*$")).alias("blanks"),
        F.count_distinct(value).alias("distinct_values"),
    )
    return profile.select(F.lit(table_name).alias("table_name"), "run_date", "column_name", "rows", "nulls",
                          "blanks", "distinct_values")


def _null_profile_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, _run_date AS run_date, '{c}' AS column_name, "
            f"CAST(count(*) AS BIGINT) AS \"rows\", CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
            f"CAST(count(CASE WHEN regexp_full_match({c}, '\\s*') THEN 1 END) AS BIGINT) AS blanks, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {table} GROUP BY _run_date")
    return "\nUNION ALL\n".join(parts)


_INFO_COLUMNS = ["facility_id", "facility_name", "address", "citytown", "state", "zip_code", "countyparish",
                 "telephone_number", "hospital_type", "hospital_ownership", "emergency_services",
                 "meets_interop_criteria", "hospital_overall_rating", "hospital_overall_rating_footnote"]

RAW_COLUMN_NULL_PROFILE_SQL = (
    _null_profile_sql("raw_inpatient_charges", INPATIENT_SOURCE_COLUMNS + ["_source_file", "_loaded_at"])
    + "\nUNION ALL\n"
    + _null_profile_sql("raw_hospital_info", _INFO_COLUMNS + ["_source_file", "_loaded_at"]))


def raw_column_null_profile(raw_inpatient: DataFrame, raw_info: DataFrame) -> DataFrame:
    """Column gaps of both raw tables, per run."""
    return (column_null_profile(raw_inpatient, "raw_inpatient_charges")
            .unionByName(column_null_profile(raw_info, "raw_hospital_info")))


HOSPITAL_NAME_DRIFT_SQL = """
SELECT _run_date AS run_date, rndrng_prvdr_ccn AS provider_ccn, CAST(count(*) AS BIGINT) AS variants,
       list_sort(list_filter(list_distinct(list(rndrng_prvdr_org_name)), lambda x: x IS NOT NULL)) AS names
FROM (SELECT DISTINCT _run_date, rndrng_prvdr_ccn, rndrng_prvdr_org_name, rndrng_prvdr_city,
                      rndrng_prvdr_state_abrvtn, rndrng_prvdr_zip5, rndrng_prvdr_ruca, rndrng_prvdr_ruca_desc
      FROM raw_inpatient_charges WHERE rndrng_prvdr_ccn IS NOT NULL)
GROUP BY _run_date, rndrng_prvdr_ccn
HAVING count(*) > 1
"""


def hospital_name_drift(raw_inpatient: DataFrame) -> DataFrame:
    """Hospitals whose descriptive attributes differ within one run.

    Each such hospital gets several rows in the hospital dimension.
    """
    attrs = ["rndrng_prvdr_org_name", "rndrng_prvdr_city", "rndrng_prvdr_state_abrvtn", "rndrng_prvdr_zip5",
             "rndrng_prvdr_ruca", "rndrng_prvdr_ruca_desc"]
    tuples = (raw_inpatient.where(F.col("rndrng_prvdr_ccn").isNotNull())
              .select("_run_date", "rndrng_prvdr_ccn", *attrs).distinct())
    drift = tuples.groupBy("_run_date", "rndrng_prvdr_ccn").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("rndrng_prvdr_org_name")).alias("names"))
    return drift.where(F.col("variants") > 1).select(
        F.col("_run_date").alias("run_date"), F.col("rndrng_prvdr_ccn").alias("provider_ccn"), "variants", "names")


DRG_DESCRIPTION_DRIFT_SQL = """
SELECT drg_cd AS drg_code, CAST(count(DISTINCT drg_desc) AS BIGINT) AS description_count,
       list_sort(list_filter(list_distinct(list(drg_desc)), lambda x: x IS NOT NULL)) AS descriptions,
       min(_run_date) AS first_run_date, max(_run_date) AS last_run_date
FROM raw_inpatient_charges WHERE drg_cd IS NOT NULL
GROUP BY drg_cd HAVING count(DISTINCT drg_desc) >= 2
"""


def drg_description_drift(raw_inpatient: DataFrame) -> DataFrame:
    """Procedure group codes with more than one description across runs."""
    per_code = raw_inpatient.where(F.col("drg_cd").isNotNull()).groupBy("drg_cd").agg(
        F.count_distinct("drg_desc").alias("description_count"),
        F.array_sort(F.collect_set("drg_desc")).alias("descriptions"),
        F.min("_run_date").alias("first_run_date"),
        F.max("_run_date").alias("last_run_date"))
    return per_code.where(F.col("description_count") >= 2).withColumnRenamed("drg_cd", "drg_code")
