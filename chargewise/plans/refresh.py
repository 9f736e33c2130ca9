"""The monthly refresh: load, stage, model, check and publish.

1. Load the newest finished run of both sources into their raw tables; if
   either fails to reconcile the job stops before any mart changes.
2. Publish staging, the two dimensions, the fact and the charge variation
   report as tables. Staged charges are stored by run, and only runs that
   changed are staged again. Every layer is built from the stored one before
   it, and readers see each table's old rows until its new ones are complete.
3. Evaluate the declared quality rules over the published layers and write
   their results table. Rules on rows are counted by run and the counts kept,
   so only runs that changed are checked again.
4. Register every published table as a temporary view under its model name,
   so analyses can be written in SQL against them.
5. Fail when any rule fails; the marts stay published so analysts can
   inspect what the rules found.

A rerun over the same landed runs produces the same tables. A refresh that
proves bad can be undone: :func:`snapshot` before it, :func:`restore` after it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargewise.operators import checks
from chargewise.plans.marts import MART_TABLES, STAGED_TABLES, PublishedWarehouse, refresh_warehouse
from chargewise.plans.quality import WAREHOUSE_RULES
from chargewise.sources import loads, store


class QualityFailure(RuntimeError):
    """A declared data-quality rule failed; lists every failed rule."""

    def __init__(self, failed: list[str]):
        super().__init__("data-quality rules failed: " + "; ".join(failed))
        self.failed = failed


@dataclass
class RefreshResult:
    report: DataFrame
    quality: DataFrame
    failed_rules: list[str]
    loads: list[loads.LoadResult]


def monthly_refresh(pages: DataFrame, manifests: DataFrame, raw_paths: dict[str, str], mart_root: str,
                    work_dir: str, strict: bool = True) -> RefreshResult:
    """Run the whole monthly job; see the module documentation for the steps."""
    spark = pages.sparkSession
    results = [loads.load_run(pages, manifests, raw_paths[ds], ds, f"{work_dir}/{ds}")
               for ds in ("inpatient", "hospital_info")]

    wh = refresh_warehouse(spark, raw_paths, mart_root)
    quality = store.replace_table(check_warehouse(spark, wh, raw_paths, mart_root), f"{mart_root}/quality_results")
    for name, df in {"stg_inpatient_charges": wh.stg_inpatient_charges, "stg_hospital_info": wh.hospital_info,
                     "dim_hospital": wh.dim_hospital, "dim_drg": wh.dim_drg, "fact_procedure_charges": wh.fact,
                     "rpt_charge_variation": wh.report, "quality_results": quality}.items():
        df.createOrReplaceTempView(name)
    failed = checks.failed_rules(quality)
    if failed and strict:
        raise QualityFailure(failed)
    return RefreshResult(wh.report, quality, failed, results)


def count_rule_failures(spark: SparkSession, raw_paths: dict[str, str], mart_root: str) -> dict[str, list[str]]:
    """Count the rows that break a rule in each new or replaced run; returns the runs checked by model."""
    by_run = {"raw_inpatient_charges": raw_paths["inpatient"], "raw_hospital_info": raw_paths["hospital_info"],
              "stg_inpatient_charges": f"{mart_root}/stg_inpatient_charges"}
    return {model: store.derive(spark, path, f"{mart_root}/rule_failures/{model}",
                                partial(checks.row_failures, rules=checks.row_rules(WAREHOUSE_RULES, model),
                                        by=[store.RUN_COLUMN]))
            for model, path in by_run.items()}


def check_warehouse(spark: SparkSession, wh: PublishedWarehouse, raw_paths: dict[str, str], mart_root: str) -> DataFrame:
    """The result of every warehouse rule: tables of all runs from counts by run, the newest run's tables whole."""
    counted = {model: store.read(spark, f"{mart_root}/rule_failures/{model}")
               for model in count_rule_failures(spark, raw_paths, mart_root)}
    models = {"stg_hospital_info": wh.hospital_info, "dim_hospital": wh.dim_hospital, "fact_procedure_charges": wh.fact}
    return checks.evaluate(models, WAREHOUSE_RULES, counted)


def snapshot(spark: SparkSession, raw_paths: dict[str, str], mart_root: str) -> dict[str, int]:
    """The current version of both raw tables, staging and all marts, by path."""
    paths = [raw_paths["inpatient"], raw_paths["hospital_info"], *(f"{mart_root}/{t}" for t in STAGED_TABLES + MART_TABLES)]
    return {path: store.latest(spark, path).number for path in paths}


def restore(spark: SparkSession, versions: dict[str, int]) -> None:
    """Return every table of a :func:`snapshot` to its version then; doing so again changes nothing."""
    for path, number in versions.items():
        store.roll_back(spark, path, number)
