"""One function per named query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``: the two raw
tables (``raw_inpatient_charges``, ``raw_hospital_info``), the patient survey
(``raw_patient_survey``), the landed pages (``landed_pages``) and the fetch manifests (``landing_manifests``). Every
function reads the tables it needs and returns a lazy DataFrame; jobs that
write (loads, backups, refreshes, streams) write below the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewise import tables
from chargewise.files import is_folder
from chargewise.operators import checks
from chargewise.operators.snapshots import run_list
from chargewise.plans import analyses, comparisons, history, markets, models, networks, profiling, quality
from chargewise.plans.marts import FACT_COLUMNS, Warehouse, open_warehouse, publish_warehouse, refresh_warehouse
from chargewise.plans.refresh import QualityFailure, monthly_refresh as _monthly_refresh, restore, snapshot
from chargewise.plans.staging import stg_hospital_info as _stg_hospital_info
from chargewise.plans.staging import stg_inpatient_charges as _stg_inpatient_charges
from chargewise.session import apply_required_conf, fresh_dir
from chargewise.sources import backup, landing, loads, store
from chargewise.sources.store import publish
from chargewise.streaming import charges as charge_stream
from chargewise.streaming import pages as pages_stream


def _raw_inpatient(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return tables.read_table(spark, tables_dir, tables.RAW_INPATIENT)


def _raw_hospital_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return tables.read_table(spark, tables_dir, tables.RAW_HOSPITAL_INFO)


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The staging and mart models over the raw tables in ``tables_dir``."""
    apply_required_conf(spark)
    return Warehouse(_raw_inpatient(spark, tables_dir), _raw_hospital_info(spark, tables_dir))


# --- Staging and marts -------------------------------------------------------------------------

def build_stg_inpatient_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return _stg_inpatient_charges(_raw_inpatient(spark, tables_dir))


def build_stg_hospital_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return _stg_hospital_info(_raw_hospital_info(spark, tables_dir))


def build_dim_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).dim_hospital


def build_dim_drg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).dim_drg


def build_fact_procedure_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).fact


def build_rpt_charge_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the charge variation report as a table, replacing the previous one."""
    report = warehouse(spark, tables_dir).report
    return publish(report, f"{fresh_dir(spark, 'marts')}/rpt_charge_variation")


# --- Analyses ----------------------------------------------------------------------------------

def drg_charge_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.drg_charge_spread(warehouse(spark, tables_dir))


def charge_by_rating_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.charge_by_rating_tier(warehouse(spark, tables_dir))


def most_expensive_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.most_expensive_states(warehouse(spark, tables_dir))


def outlier_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.outlier_hospitals(warehouse(spark, tables_dir))


def publish_marts_and_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store staging and marts as tables, then answer the four pricing questions from them."""
    published = publish_warehouse(_raw_inpatient(spark, tables_dir), _raw_hospital_info(spark, tables_dir),
                                  fresh_dir(spark, "published"))
    return analyses.pricing_findings(published)


def within_city_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.within_city_price_spread(warehouse(spark, tables_dir))


def cheapest_hospitals_per_drg_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.cheapest_hospitals_per_drg_state(warehouse(spark, tables_dir))


def hospital_charge_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.hospital_charge_profile(warehouse(spark, tables_dir))


def top_hospitals_by_estimated_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.top_hospitals_by_estimated_revenue(warehouse(spark, tables_dir))


def charge_to_payment_gap_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.charge_to_payment_gap_by_state(warehouse(spark, tables_dir))


def discharge_weighted_drg_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.discharge_weighted_drg_charges(warehouse(spark, tables_dir))


def rural_urban_charge_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.rural_urban_charge_comparison(warehouse(spark, tables_dir))


def charge_by_ownership_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.charge_by_ownership_and_type(warehouse(spark, tables_dir))


def emergency_services_charge_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.emergency_services_charge_comparison(warehouse(spark, tables_dir))


def service_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.service_line_summary(warehouse(spark, tables_dir))


def rating_tier_charge_by_drg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.rating_tier_charge_by_drg(warehouse(spark, tables_dir))


def state_drg_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.state_drg_price_index(warehouse(spark, tables_dir))


def hospital_charge_percentile_in_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.hospital_charge_percentile_in_state(warehouse(spark, tables_dir))


def drg_volume_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.drg_volume_leaders(warehouse(spark, tables_dir))


def drg_coverage_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.drg_coverage_by_state(warehouse(spark, tables_dir))


def county_charge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.county_charge_summary(warehouse(spark, tables_dir))


def medicare_pct_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.medicare_pct_distribution(warehouse(spark, tables_dir))


def drg_charge_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.drg_charge_quartiles(warehouse(spark, tables_dir))


def drg_state_price_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.drg_state_price_dispersion(warehouse(spark, tables_dir))


def approx_hospitals_per_drg_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.approx_hospitals_per_drg_state(warehouse(spark, tables_dir))


def approx_median_charge_per_drg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.approx_median_charge_per_drg(warehouse(spark, tables_dir))


def charge_variation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.charge_variation_totals(warehouse(spark, tables_dir))


def rating_effect_on_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.rating_effect_on_charges(warehouse(spark, tables_dir))


def shopping_savings_by_drg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.shopping_savings_by_drg(warehouse(spark, tables_dir))


def charge_inflation_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.charge_inflation_index(_raw_inpatient(spark, tables_dir))


def charge_variation_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.charge_variation_drivers(warehouse(spark, tables_dir))


def competition_effect_on_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.competition_effect_on_charges(warehouse(spark, tables_dir))


def best_value_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    survey = tables.read_table(spark, tables_dir, tables.RAW_PATIENT_SURVEY)
    return markets.best_value_hospitals(warehouse(spark, tables_dir), survey)


def narrow_network_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Few hospitals per state that together offer every procedure group at or below the state's median charge."""
    offers = networks.fair_offers(warehouse(spark, tables_dir))
    return networks.narrow_networks(offers, fresh_dir(spark, "networks"))


# --- Raw profiles ------------------------------------------------------------------------------

def raw_inpatient_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.raw_inpatient_profile(_raw_inpatient(spark, tables_dir))


def approx_raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_raw_profile(_raw_inpatient(spark, tables_dir))


def raw_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.raw_duplicate_keys(_raw_inpatient(spark, tables_dir))


def duplicate_keys_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_keys_sample(_raw_inpatient(spark, tables_dir))


def dedupe_raw_inpatient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dedupe_raw_inpatient(_raw_inpatient(spark, tables_dir))


def raw_column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.raw_column_null_profile(_raw_inpatient(spark, tables_dir), _raw_hospital_info(spark, tables_dir))


def hospital_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.hospital_name_drift(_raw_inpatient(spark, tables_dir))


def drg_description_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.drg_description_drift(_raw_inpatient(spark, tables_dir))


# --- Data quality ------------------------------------------------------------------------------

def run_quality_assertions(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Evaluate all rules and store the results table.

    With ``strict`` a failing rule raises :class:`QualityFailure` after the
    results are stored; otherwise the stored results say which rules failed.
    """
    wh = warehouse(spark, tables_dir)
    # The hospital models are small and each is read by three rules: keep them for the evaluation.
    kept = [wh.hospital_info.persist(StorageLevel.MEMORY_AND_DISK),
            wh.dim_hospital.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        stored = publish(quality.run_quality_assertions(wh), f"{fresh_dir(spark, 'quality')}/quality_results")
    finally:
        for df in kept:
            df.unpersist()
    failed = checks.failed_rules(stored)
    if failed and strict:
        raise QualityFailure(failed)
    return stored


def _rule_results(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    return quality.run_quality_assertions(warehouse(spark, tables_dir)).where(F.col("rule") == rule)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of the not-null rules (null rows per column)."""
    return _rule_results(spark, tables_dir, checks.NOT_NULL)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of the uniqueness rules (repeated non-null values per column)."""
    return _rule_results(spark, tables_dir, checks.UNIQUE)


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of the accepted-values rules (distinct values outside the list)."""
    return _rule_results(spark, tables_dir, checks.ACCEPTED_VALUES)


def check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of the expression rules (rows where the predicate is false)."""
    return _rule_results(spark, tables_dir, checks.EXPRESSION)


def quality_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_violation_rows(_raw_inpatient(spark, tables_dir))


def quarantine_invalid_inpatient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write passing newest-run rows to staging and the rest to a quarantine table."""
    apply_required_conf(spark)
    passing, quarantined = quality.split_newest_run(_raw_inpatient(spark, tables_dir))
    root = fresh_dir(spark, "quarantine")
    publish(passing, f"{root}/stg_inpatient_charges")
    return publish(quarantined, f"{root}/quarantined_inpatient_rows")


# --- Across runs -------------------------------------------------------------------------------

def hospital_info_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return history.hospital_info_history(_raw_hospital_info(spark, tables_dir))


def rating_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return history.rating_changes_between_runs(_raw_hospital_info(spark, tables_dir))


def hospital_entry_exit_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.hospital_entry_exit_by_run(_raw_inpatient(spark, tables_dir))


def run_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.run_snapshot_diff(_raw_inpatient(spark, tables_dir))


def run_over_run_charge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return history.run_over_run_charge_changes(_raw_inpatient(spark, tables_dir))


def drg_charge_trend_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return history.drg_charge_trend_by_run(_raw_inpatient(spark, tables_dir))


def fact_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every inpatient run in order to a persistent fact keyed by ``charge_id``."""
    apply_required_conf(spark)
    raw = _raw_inpatient(spark, tables_dir)
    path = f"{fresh_dir(spark, 'fact-merge')}/fact_procedure_charges"
    runs = run_list(raw, "_run_date")
    for run in runs or [""]:
        history.merge_into_fact(path, history.fact_rows_of_run(raw, run))
    return store.read(spark, path).select(*FACT_COLUMNS)


def unmatched_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.unmatched_hospitals(warehouse(spark, tables_dir))


def facility_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return history.facility_identity_components(_raw_hospital_info(spark, tables_dir))


# --- Landing zone ------------------------------------------------------------------------------

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return tables.read_table(spark, tables_dir, tables.LANDED_PAGES)


def _manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return tables.read_table(spark, tables_dir, tables.LANDING_MANIFESTS)


def unwrap_page_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return landing.unwrap_page_payloads(_pages(spark, tables_dir), _manifests(spark, tables_dir))


def landed_run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return landing.landed_run_manifest(_pages(spark, tables_dir))


def select_latest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.select_latest_runs(_manifests(spark, tables_dir))


def scan_landed_inpatient_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest finished inpatient run read from its pages as raw rows; no raw table changes."""
    apply_required_conf(spark)
    run = landing.latest_run(_manifests(spark, tables_dir), "inpatient")
    return loads.scan_run(_pages(spark, tables_dir), "inpatient", run, f"{fresh_dir(spark, 'scan')}/pages")


def reconcile_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    counts = landing.raw_run_counts(_raw_inpatient(spark, tables_dir), _raw_hospital_info(spark, tables_dir))
    return landing.reconcile_run_counts(_manifests(spark, tables_dir), _pages(spark, tables_dir), counts)


def landed_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return landing.landed_page_audit(_pages(spark, tables_dir), _manifests(spark, tables_dir))


def manifest_page_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.manifest_page_inventory(_manifests(spark, tables_dir), _pages(spark, tables_dir),
                                           _raw_inpatient(spark, tables_dir), _raw_hospital_info(spark, tables_dir))


def page_overlap_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return landing.page_overlap_detection(_pages(spark, tables_dir))


def raw_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    reference = {"inpatient": _raw_inpatient(spark, tables_dir).columns,
                 "hospital_info": _raw_hospital_info(spark, tables_dir).columns}
    return landing.raw_schema_drift(_pages(spark, tables_dir), reference)


def backup_landed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up every landed page and finished-run manifest to a fresh object root."""
    apply_required_conf(spark)
    root = fresh_dir(spark, "backup")
    return backup.backup_landed_runs(_pages(spark, tables_dir), _manifests(spark, tables_dir),
                                     f"{root}/objects", f"{root}/report")


def restore_runs_from_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up the landed runs, then rebuild a landing zone from the backup alone."""
    apply_required_conf(spark)
    root = fresh_dir(spark, "restore")
    backup.backup_landed_runs(_pages(spark, tables_dir), _manifests(spark, tables_dir),
                              f"{root}/objects", f"{root}/report")
    return backup.restore_runs(spark, f"{root}/objects", f"{root}/landing")


# --- Loads -------------------------------------------------------------------------------------

def raw_warehouse(spark: SparkSession, tables_dir: str, purpose: str,
                  datasets: tuple[str, ...] = ("inpatient", "hospital_info")) -> dict[str, str]:
    """Raw tables for a loading job: they begin with the given tables' rows, which are read where they are."""
    apply_required_conf(spark)
    root = fresh_dir(spark, purpose)
    paths = {dataset: f"{root}/{tables.DATASET_TABLES[dataset]}" for dataset in datasets}
    for dataset, path in paths.items():
        store.adopt(spark, path, tables.table_path(tables_dir, tables.DATASET_TABLES[dataset]))
    return {**paths, "work": f"{root}/work"}


def load_latest_run(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """Load the newest finished run of ``dataset``; return the raw table with that run replaced.

    The given table is only read: the load writes its own run and nothing else.
    """
    paths = raw_warehouse(spark, tables_dir, f"load-{dataset}", (dataset,))
    loads.load_run(_pages(spark, tables_dir), _manifests(spark, tables_dir), paths[dataset], dataset, paths["work"])
    return loads.read_raw_table(spark, paths[dataset])


def load_latest_inpatient_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_latest_run(spark, tables_dir, "inpatient")


def load_latest_hospital_info_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_latest_run(spark, tables_dir, "hospital_info")


def load_named_run(spark: SparkSession, tables_dir: str, dataset: str = "hospital_info",
                   run_date: str = "2025-12-15") -> DataFrame:
    """Load one named run if it reconciles; report the counts and whether it loaded."""
    paths = raw_warehouse(spark, tables_dir, "load-named", (dataset,))
    result = loads.load_run(_pages(spark, tables_dir), _manifests(spark, tables_dir), paths[dataset], dataset,
                            paths["work"], run_date=run_date, strict=False)
    return loads.result_frame(spark, result)


# --- Streams -----------------------------------------------------------------------------------

def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, StructType, str]:
    """Folder, schema and file pattern that stream a table stored as one file or as a folder."""
    path = tables.table_path(tables_dir, name)
    folder, pattern = (path, "*.parquet") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")
    return folder, tables.read_table(spark, tables_dir, name).schema, pattern


def stream_pages_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed pages into the raw inpatient table, committing reconciled runs; the given table is only read."""
    apply_required_conf(spark)
    paths = raw_warehouse(spark, tables_dir, "stream-load", ("inpatient",))
    return pages_stream.stream_pages_to_raw(
        spark, *_stream_source(spark, tables_dir, tables.LANDED_PAGES),
        lambda: _manifests(spark, tables_dir), paths["inpatient"], paths["work"])


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    root = fresh_dir(spark, "stream-quality")
    return pages_stream.stream_quality_monitor(
        spark, *_stream_source(spark, tables_dir, tables.LANDED_PAGES),
        f"{root}/counts", f"{root}/checkpoint")


def stream_drg_charge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    root = fresh_dir(spark, "stream-drg")
    return charge_stream.stream_drg_charge_stats(
        spark, *_stream_source(spark, tables_dir, tables.RAW_INPATIENT),
        f"{root}/stats", f"{root}/checkpoint")


# --- The monthly job ---------------------------------------------------------------------------

def monthly_refresh(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Load both newest runs over the raw tables, publish every layer, check, report.

    Returns the published charge variation report. With ``strict`` a failing
    quality rule raises after publishing; otherwise the rule results are in
    the published ``quality_results`` table beside the marts.
    """
    apply_required_conf(spark)
    paths = raw_warehouse(spark, tables_dir, "monthly")
    root = paths["inpatient"].rsplit("/", 1)[0]
    result = _monthly_refresh(_pages(spark, tables_dir), _manifests(spark, tables_dir), paths,
                              f"{root}/marts", paths["work"], strict=strict)
    return result.report


def roll_back_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the warehouse, run the monthly refresh over it, and undo the refresh.

    Returns the report's rows as they were after the refresh (``version``
    ``refreshed``) and as stored after the undoing (``rolled_back``).
    """
    paths = raw_warehouse(spark, tables_dir, "roll-back")
    root = paths["inpatient"].rsplit("/", 1)[0] + "/marts"
    refresh_warehouse(spark, paths, root)
    before = snapshot(spark, paths, root)
    refreshed = _monthly_refresh(_pages(spark, tables_dir), _manifests(spark, tables_dir), paths, root, paths["work"],
                                 strict=False).report
    restore(spark, before)
    versions = {"refreshed": refreshed, "rolled_back": open_warehouse(spark, root).report}
    first, second = (report.select(F.lit(name).alias("version"), "*") for name, report in versions.items())
    return first.unionByName(second)


# --- Models ------------------------------------------------------------------------------------

def hospital_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.hospital_price_index(warehouse(spark, tables_dir))


def predict_medicare_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.predict_medicare_payment(warehouse(spark, tables_dir))


def hospital_peer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.hospital_peer_clusters(warehouse(spark, tables_dir))


def predict_star_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    survey = tables.read_table(spark, tables_dir, tables.RAW_PATIENT_SURVEY)
    return models.predict_star_rating(warehouse(spark, tables_dir), markets.patient_ratings(survey))


def charge_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.charge_anomaly_scores(warehouse(spark, tables_dir))
