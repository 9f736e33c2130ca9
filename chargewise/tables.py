"""Names and locations of the warehouse's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_INPATIENT = "raw_inpatient_charges"
RAW_HOSPITAL_INFO = "raw_hospital_info"
RAW_PATIENT_SURVEY = "raw_patient_survey"
LANDED_PAGES = "landed_pages"
LANDING_MANIFESTS = "landing_manifests"

# Which raw table each landed dataset loads into, and its page size.
DATASET_TABLES = {"inpatient": RAW_INPATIENT, "hospital_info": RAW_HOSPITAL_INFO}
PAGE_SIZES = {"inpatient": 5000, "hospital_info": 500}

LINEAGE_COLUMNS = ["_source_file", "_run_date", "_loaded_at"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<dir>/<name>.parquet`` (a file or a folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
