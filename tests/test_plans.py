"""Physical plans keep the properties the jobs are designed around at scale."""

from __future__ import annotations

import pytest

from chargewise import jobs

LAZY_QUERIES = [
    "build_stg_inpatient_charges", "build_stg_hospital_info", "build_dim_hospital", "build_dim_drg",
    "build_fact_procedure_charges", "drg_charge_spread", "charge_by_rating_tier", "most_expensive_states",
    "outlier_hospitals", "within_city_price_spread", "cheapest_hospitals_per_drg_state", "hospital_charge_profile",
    "top_hospitals_by_estimated_revenue", "charge_to_payment_gap_by_state", "discharge_weighted_drg_charges",
    "rural_urban_charge_comparison", "charge_by_ownership_and_type", "emergency_services_charge_comparison",
    "service_line_summary", "rating_tier_charge_by_drg", "state_drg_price_index", "drg_volume_leaders",
    "drg_coverage_by_state", "county_charge_summary", "medicare_pct_distribution", "drg_state_price_dispersion",
    "approx_hospitals_per_drg_state", "approx_median_charge_per_drg", "raw_inpatient_profile",
    "raw_duplicate_keys", "dedupe_raw_inpatient", "raw_column_null_profile", "hospital_name_drift",
    "drg_description_drift", "quality_violation_rows", "unmatched_hospitals", "rating_changes_between_runs",
    "hospital_entry_exit_by_run", "run_snapshot_diff", "run_over_run_charge_changes", "drg_charge_trend_by_run",
    "hospital_info_history", "unwrap_page_payloads", "landed_run_manifest", "landed_page_audit",
    "page_overlap_detection", "reconcile_run_counts", "charge_anomaly_scores",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_cartesian_products(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["drg_charge_spread", "hospital_charge_profile", "charge_by_rating_tier",
                                  "rating_tier_charge_by_drg", "service_line_summary"])
def test_group_windows_are_never_unpartitioned(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "Window" not in plan


def test_newest_run_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(jobs.build_fact_procedure_charges(spark, small_dir))
    assert "EqualTo(_run_date,ScalarSubquery" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.cheapest_hospitals_per_drg_state(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_pages_are_parsed_once_per_shape(spark, small_dir):
    plan = plan_of(jobs.unwrap_page_payloads(spark, small_dir))
    assert plan.count("from_json(ArrayType(MapType") == 1
