"""Every query that has reference SQL returns exactly what the SQL states.

The SQL runs in DuckDB over the same tables; both sides run on the medium
tables and on the small table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from chargewise import jobs
from chargewise.plans import analyses, comparisons, history, markets, marts, profiling, quality
from chargewise.sources import landing
from chargewise.streaming import charges
from tests.compare import assert_same
from tests.conftest import data_root

CASES = {
    "charge_variation_drivers": markets.CHARGE_VARIATION_DRIVERS_SQL,
    "competition_effect_on_charges": markets.COMPETITION_EFFECT_ON_CHARGES_SQL,
    "best_value_hospitals": markets.BEST_VALUE_HOSPITALS_SQL,
    "landed_run_manifest": landing.LANDED_RUN_MANIFEST_SQL,
    "select_latest_runs": landing.SELECT_LATEST_RUNS_SQL,
    "reconcile_run_counts": landing.RECONCILE_RUN_COUNTS_SQL,
    "landed_page_audit": landing.LANDED_PAGE_AUDIT_SQL,
    "dedupe_raw_inpatient": profiling.DEDUPE_RAW_INPATIENT_SQL,
    "raw_inpatient_profile": profiling.RAW_INPATIENT_PROFILE_SQL,
    "raw_duplicate_keys": profiling.RAW_DUPLICATE_KEYS_SQL,
    "raw_column_null_profile": profiling.RAW_COLUMN_NULL_PROFILE_SQL,
    "build_stg_inpatient_charges": marts.STG_INPATIENT_CHARGES_SQL,
    "build_stg_hospital_info": marts.STG_HOSPITAL_INFO_SQL,
    "build_dim_hospital": marts.DIM_HOSPITAL_SQL,
    "build_dim_drg": marts.DIM_DRG_SQL,
    "build_fact_procedure_charges": marts.FACT_PROCEDURE_CHARGES_SQL,
    "build_rpt_charge_variation": marts.RPT_CHARGE_VARIATION_SQL,
    "fact_upsert_merge": history.FACT_UPSERT_MERGE_SQL,
    "hospital_info_history": history.HOSPITAL_INFO_HISTORY_SQL,
    "quarantine_invalid_inpatient_rows": quality.QUARANTINE_INVALID_INPATIENT_ROWS_SQL,
    "run_quality_assertions": quality.RUN_QUALITY_ASSERTIONS_SQL,
    "quality_violation_rows": quality.QUALITY_VIOLATION_ROWS_SQL,
    "unmatched_hospitals": history.UNMATCHED_HOSPITALS_SQL,
    "hospital_name_drift": profiling.HOSPITAL_NAME_DRIFT_SQL,
    "drg_description_drift": profiling.DRG_DESCRIPTION_DRIFT_SQL,
    "rating_changes_between_runs": history.RATING_CHANGES_BETWEEN_RUNS_SQL,
    "hospital_entry_exit_by_run": history.HOSPITAL_ENTRY_EXIT_BY_RUN_SQL,
    "run_snapshot_diff": history.RUN_SNAPSHOT_DIFF_SQL,
    "facility_identity_components": history.FACILITY_IDENTITY_COMPONENTS_SQL,
    "drg_charge_spread": analyses.DRG_CHARGE_SPREAD_SQL,
    "charge_by_rating_tier": analyses.CHARGE_BY_RATING_TIER_SQL,
    "most_expensive_states": analyses.MOST_EXPENSIVE_STATES_SQL,
    "outlier_hospitals": analyses.OUTLIER_HOSPITALS_SQL,
    "within_city_price_spread": analyses.WITHIN_CITY_PRICE_SPREAD_SQL,
    "cheapest_hospitals_per_drg_state": analyses.CHEAPEST_HOSPITALS_PER_DRG_STATE_SQL,
    "hospital_charge_profile": analyses.HOSPITAL_CHARGE_PROFILE_SQL,
    "top_hospitals_by_estimated_revenue": analyses.TOP_HOSPITALS_BY_ESTIMATED_REVENUE_SQL,
    "charge_to_payment_gap_by_state": analyses.CHARGE_TO_PAYMENT_GAP_BY_STATE_SQL,
    "discharge_weighted_drg_charges": analyses.DISCHARGE_WEIGHTED_DRG_CHARGES_SQL,
    "rural_urban_charge_comparison": analyses.RURAL_URBAN_CHARGE_COMPARISON_SQL,
    "charge_by_ownership_and_type": analyses.CHARGE_BY_OWNERSHIP_AND_TYPE_SQL,
    "emergency_services_charge_comparison": analyses.EMERGENCY_SERVICES_CHARGE_COMPARISON_SQL,
    "service_line_summary": analyses.SERVICE_LINE_SUMMARY_SQL,
    "rating_tier_charge_by_drg": analyses.RATING_TIER_CHARGE_BY_DRG_SQL,
    "state_drg_price_index": analyses.STATE_DRG_PRICE_INDEX_SQL,
    "hospital_charge_percentile_in_state": analyses.HOSPITAL_CHARGE_PERCENTILE_IN_STATE_SQL,
    "drg_volume_leaders": analyses.DRG_VOLUME_LEADERS_SQL,
    "drg_coverage_by_state": analyses.DRG_COVERAGE_BY_STATE_SQL,
    "county_charge_summary": analyses.COUNTY_CHARGE_SUMMARY_SQL,
    "medicare_pct_distribution": analyses.MEDICARE_PCT_DISTRIBUTION_SQL,
    "drg_charge_quartiles": analyses.DRG_CHARGE_QUARTILES_SQL,
    "run_over_run_charge_changes": history.RUN_OVER_RUN_CHARGE_CHANGES_SQL,
    "drg_charge_trend_by_run": history.DRG_CHARGE_TREND_BY_RUN_SQL,
    "stream_drg_charge_stats": charges.STREAM_DRG_CHARGE_STATS_SQL,
    "duplicate_keys_sample": profiling.DUPLICATE_KEYS_SAMPLE_SQL,
    "drg_state_price_dispersion": analyses.DRG_STATE_PRICE_DISPERSION_SQL,
    "charge_variation_totals": comparisons.CHARGE_VARIATION_TOTALS_SQL,
    "rating_effect_on_charges": comparisons.RATING_EFFECT_ON_CHARGES_SQL,
    "shopping_savings_by_drg": comparisons.SHOPPING_SAVINGS_BY_DRG_SQL,
    "charge_inflation_index": comparisons.CHARGE_INFLATION_INDEX_SQL,
    "manifest_page_inventory": landing.MANIFEST_PAGE_INVENTORY_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "check_accepted_values": quality.CHECK_ACCEPTED_VALUES_SQL,
    "check_expression": quality.CHECK_EXPRESSION_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, CASES[name])
