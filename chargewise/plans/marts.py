"""Mart models: the hospital and procedure-group dimensions, the charge fact and
the charge variation report.

The inpatient marts read only the newest loaded inpatient run: raw tables keep
every run, and the fact's ``charge_id`` leaves out the run, so reading all runs
would duplicate facts. Hospital quality data is the newest row per facility
over all runs (see :func:`chargewise.plans.staging.stg_hospital_info`).

The dimensions keep a DISTINCT over hospital and procedure attributes, so a
hospital with two name spellings in a run has two dimension rows and
multiplies the fact rows it joins; the quality rules report that case.

Joins are plain equi-joins; adaptive execution turns the dimension side into
a broadcast only after it has measured that side's size, and otherwise keeps
a sort-merge join (splitting a skewed fact partition when one key dominates).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.domain import drg_prefix, rating_tier, surrogate_key
from chargewise.functions.exact import mean_rounded, round_div
from chargewise.plans import sqltext
from chargewise.plans.staging import (STG_HOSPITAL_COLUMNS, newest_hospital_rows, newest_inpatient, newest_run,
                                      stg_hospital_info, stg_inpatient_charges, typed_hospital_info)
from chargewise.sources import store

FACT_COLUMNS = ["charge_id", "provider_ccn", "drg_code", "run_date", "total_discharges", "avg_submitted_charge",
                "avg_total_payment", "avg_medicare_payment", "est_total_revenue", "charge_to_payment_gap",
                "medicare_pct_of_charge"]

REPORT_KEYS = ["drg_code", "drg_description", "state", "rating_tier"]


def dim_hospital(newest_charges: DataFrame, hospital_info: DataFrame) -> DataFrame:
    """Distinct hospital attributes from charges, enriched with quality data."""
    charges = newest_charges.select("provider_ccn", "provider_name", "provider_city", "provider_state",
                                    "provider_zip", "ruca_code", "ruca_description").distinct()
    info = hospital_info.select("provider_ccn", F.col("hospital_name").alias("info_name"), "hospital_type",
                                "ownership", "emergency_services", "overall_rating", "county", "phone")
    joined = charges.join(info, "provider_ccn", "left")
    return joined.select(
        "provider_ccn",
        F.coalesce("info_name", "provider_name").alias("hospital_name"),
        F.col("provider_city").alias("city"),
        F.col("provider_state").alias("state"),
        F.col("provider_zip").alias("zip"),
        "ruca_code", "ruca_description", "hospital_type", "ownership", "emergency_services",
        "overall_rating", "county", "phone",
        rating_tier("overall_rating").alias("rating_tier"),
    )


def dim_drg(newest_charges: DataFrame) -> DataFrame:
    """Distinct procedure group code and description pairs with a service-line prefix."""
    pairs = newest_charges.select("drg_code", "drg_description").distinct()
    return pairs.withColumn("drg_prefix", drg_prefix("drg_description"))


def fact_procedure_charges(newest_charges: DataFrame) -> DataFrame:
    """One row per staged charge row of the newest run, with derived measures."""
    return newest_charges.select(
        surrogate_key("provider_ccn", "drg_code").alias("charge_id"),
        "provider_ccn", "drg_code", "run_date", "total_discharges",
        "avg_submitted_charge", "avg_total_payment", "avg_medicare_payment",
        F.round(F.col("avg_total_payment") * F.col("total_discharges"), 2)
         .cast("decimal(24,2)").alias("est_total_revenue"),
        F.round(F.col("avg_submitted_charge") - F.col("avg_medicare_payment"), 2)
         .cast("decimal(14,2)").alias("charge_to_payment_gap"),
        round_div(F.col("avg_medicare_payment") * 100, "avg_submitted_charge", 2, "decimal(19,2)")
        .alias("medicare_pct_of_charge"),
    )


def fact_with_hospital(fact: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Fact rows joined to every dimension row of the same hospital."""
    return fact.join(hospitals.drop("run_date"), "provider_ccn", "inner")


def rpt_charge_variation(fact: DataFrame, hospitals: DataFrame, drgs: DataFrame) -> DataFrame:
    """Charge variation per procedure group, description, state and rating tier."""
    joined = fact_with_hospital(fact, hospitals).join(drgs.select("drg_code", "drg_description"), "drg_code")
    charge = F.col("avg_submitted_charge")
    return joined.groupBy(*REPORT_KEYS).agg(
        F.count_distinct("provider_ccn").alias("hospital_count"),
        F.sum("total_discharges").cast("bigint").alias("total_discharges"),
        mean_rounded("avg_submitted_charge", 2, "decimal(12,2)").alias("avg_charge"),
        F.min(charge).cast("decimal(12,2)").alias("min_charge"),
        F.max(charge).cast("decimal(12,2)").alias("max_charge"),
        (F.max(charge) - F.min(charge)).cast("decimal(14,2)").alias("charge_range"),
        mean_rounded("avg_medicare_payment", 2, "decimal(12,2)").alias("avg_medicare_payment"),
        mean_rounded("medicare_pct_of_charge", 2, "decimal(19,2)").alias("avg_medicare_pct"),
    )


@dataclass
class Warehouse:
    """The staged and mart tables built from the two raw tables.

    Every attribute is a lazy DataFrame; nothing runs until an action.
    """

    raw_inpatient: DataFrame
    raw_hospital_info: DataFrame
    # "latest" builds the inpatient marts from the newest loaded run; "all" reads
    # every run, which repeats a hospital's facts once per run (their charge ids
    # then repeat too, and the uniqueness rule reports it).
    runs: str = "latest"

    @cached_property
    def newest_charges(self) -> DataFrame:
        if self.runs == "all":
            return stg_inpatient_charges(self.raw_inpatient)
        if self.runs != "latest":
            raise ValueError("runs must be 'latest' or 'all'")
        return newest_inpatient(self.raw_inpatient)

    @cached_property
    def hospital_info(self) -> DataFrame:
        return stg_hospital_info(self.raw_hospital_info)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        return dim_hospital(self.newest_charges, self.hospital_info)

    @cached_property
    def dim_drg(self) -> DataFrame:
        return dim_drg(self.newest_charges)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_procedure_charges(self.newest_charges)

    @cached_property
    def fact_hospital(self) -> DataFrame:
        return fact_with_hospital(self.fact, self.dim_hospital)

    @cached_property
    def report(self) -> DataFrame:
        return rpt_charge_variation(self.fact, self.dim_hospital, self.dim_drg)


@dataclass(frozen=True)
class PublishedWarehouse:
    """The stored staging and mart tables; analyses read them as they read a :class:`Warehouse`."""

    stg_inpatient_charges: DataFrame
    hospital_info: DataFrame
    dim_hospital: DataFrame
    dim_drg: DataFrame
    fact: DataFrame
    report: DataFrame

    @property
    def fact_hospital(self) -> DataFrame:
        return fact_with_hospital(self.fact, self.dim_hospital)


MART_TABLES = ["dim_hospital", "dim_drg", "fact_procedure_charges", "rpt_charge_variation"]
STAGED_TABLES = ["stg_inpatient_charges", "stg_hospital_info"]
AS_OF = "as_of"


def open_warehouse(spark: SparkSession, root: str) -> PublishedWarehouse:
    """The staging and mart tables published below ``root``, as they are now."""
    charges, info, *marts = (store.read(spark, f"{root}/{name}") for name in STAGED_TABLES + MART_TABLES)
    return PublishedWarehouse(charges.drop(store.RUN_COLUMN), info, *marts)


def publish_warehouse(raw_inpatient: DataFrame, raw_hospital_info: DataFrame, root: str) -> PublishedWarehouse:
    """Store staging and marts as tables below ``root``, replacing their previous versions.

    Each layer is built from the stored layer before it, so the raw tables are
    read once and later changes to them don't show in the published models.
    """
    staged = store.replace_table(stg_inpatient_charges(raw_inpatient), f"{root}/stg_inpatient_charges")
    return _publish_marts(newest_run(staged, "run_date"), stg_hospital_info(raw_hospital_info), root)


def refresh_warehouse(spark: SparkSession, raw_paths: dict[str, str], root: str) -> PublishedWarehouse:
    """As :func:`publish_warehouse`, for raw tables stored by run: only runs that changed are read again."""
    stage_changed_runs(spark, raw_paths["inpatient"], f"{root}/stg_inpatient_charges")
    newest = newest_run(store.read(spark, f"{root}/stg_inpatient_charges"), store.RUN_COLUMN).drop(store.RUN_COLUMN)
    merge_hospital_runs(spark, raw_paths["hospital_info"], f"{root}/newest_hospital_rows")
    return _publish_marts(newest, merged_hospital_info(spark, f"{root}/newest_hospital_rows"), root)


def stage_changed_runs(spark: SparkSession, raw_path: str, staged_path: str) -> list[str]:
    """Bring the staged charges up to date with the raw table at ``raw_path``; returns the runs written."""
    return store.derive(spark, raw_path, staged_path, lambda raw: stg_inpatient_charges(raw, keep=[store.RUN_COLUMN]))


def merge_hospital_runs(spark: SparkSession, raw_path: str, path: str) -> list[str]:
    """Keep the newest row per facility up to date with the raw table at ``raw_path``; returns the runs read.

    The table at ``path`` holds these rows as of each of the last two runs. A
    new run is merged with the rows as of the run before it. So is the newest
    run when it is loaded again, and facilities it no longer lists return to
    their older row. Only a change to an earlier run reads more than that.
    """
    found, version = store.changes(spark, raw_path, path), store.latest(spark, path)
    if version and not (found.new or found.gone):
        return []
    stored = [run for run, load in version.parts.items() if load] if version else []
    start = max((run for run in stored if all(run < changed for changed in found.new | found.gone)), default="")
    unread, targets = [run for run in found.runs if run > start], found.runs[-2:] or [""]
    for as_of in targets:
        if as_of < start or (as_of == start and as_of != targets[-1]):
            continue
        runs = [run for run in unread if start < run <= as_of]
        rows = typed_hospital_info(store.read(spark, raw_path).where(F.col(store.RUN_COLUMN).isin(runs)))
        if start:
            rows = rows.unionByName(store.read(spark, path).where(F.col(AS_OF) == start).drop(AS_OF))
        newest = newest_hospital_rows(rows).withColumn(AS_OF, F.lit(as_of))
        load = store.stage(newest, path, AS_OF)
        if as_of == targets[-1]:
            store.commit(newest, path, AS_OF, load, set(stored) - set(targets), found.new | found.gone)
        else:
            store.commit(newest, path, AS_OF, load)
        start = as_of
    return unread


def merged_hospital_info(spark: SparkSession, path: str) -> DataFrame:
    """Staged hospital information from the table that :func:`merge_hospital_runs` keeps."""
    newest = max((run for run, load in store.latest(spark, path).parts.items() if load), default="")
    return store.read(spark, path).where(F.col(AS_OF) == newest).select(*STG_HOSPITAL_COLUMNS)


def _publish_marts(newest: DataFrame, hospital_info: DataFrame, root: str) -> PublishedWarehouse:
    """Build the marts of the newest staged run, each from the stored tables before it."""
    info = store.replace_table(hospital_info, f"{root}/stg_hospital_info")
    hospitals = store.replace_table(dim_hospital(newest, info), f"{root}/dim_hospital")
    drgs = store.replace_table(dim_drg(newest), f"{root}/dim_drg")
    fact = store.replace_table(fact_procedure_charges(newest), f"{root}/fact_procedure_charges")
    store.replace_table(rpt_charge_variation(fact, hospitals, drgs), f"{root}/rpt_charge_variation")
    return open_warehouse(newest.sparkSession, root)


def register_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Register the staging and mart models as temporary views, so SQL can name them.

    They stay views over the raw tables, computed when read;
    :func:`publish_warehouse` stores the models as tables instead.
    """
    models = {
        "stg_inpatient_charges": stg_inpatient_charges(wh.raw_inpatient),
        "stg_hospital_info": wh.hospital_info,
        "dim_hospital": wh.dim_hospital,
        "dim_drg": wh.dim_drg,
        "fact_procedure_charges": wh.fact,
        "rpt_charge_variation": wh.report,
    }
    names = []
    for name, df in models.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


STG_INPATIENT_CHARGES_SQL = sqltext.with_warehouse("SELECT * FROM stg_inpatient_charges")
STG_HOSPITAL_INFO_SQL = sqltext.with_warehouse("SELECT * FROM stg_hospital_info")
DIM_HOSPITAL_SQL = sqltext.with_warehouse("SELECT * FROM dim_hospital")
DIM_DRG_SQL = sqltext.with_warehouse("SELECT * FROM dim_drg")
FACT_PROCEDURE_CHARGES_SQL = sqltext.with_warehouse("SELECT * FROM fact_procedure_charges")
RPT_CHARGE_VARIATION_SQL = sqltext.with_warehouse("SELECT * FROM rpt_charge_variation")
