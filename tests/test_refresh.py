"""The persistent merged fact and the monthly refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargewise import jobs, tables
from chargewise.plans import history
from chargewise.plans.marts import (Warehouse, merge_hospital_runs, merged_hospital_info, open_warehouse,
                                    stage_changed_runs)
from chargewise.plans.quality import run_quality_assertions
from chargewise.plans.refresh import QualityFailure, count_rule_failures, monthly_refresh
from chargewise.plans.staging import STG_HOSPITAL_COLUMNS, stg_hospital_info, stg_inpatient_charges
from chargewise.sources import loads, store
from chargewise.operators.snapshots import run_list


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merging_writes_changed_buckets_only(spark, medium_dir, tmp_path):
    raw = tables.read_table(spark, medium_dir, tables.RAW_INPATIENT)
    path, runs = str(tmp_path / "fact"), run_list(raw, "_run_date")
    for run in runs:
        history.merge_into_fact(path, history.fact_rows_of_run(raw, run))
    merged, version = store.read(spark, path), store.latest(spark, path)
    assert merged.count() == merged.select("charge_id").distinct().count()
    newest = history.fact_rows_of_run(raw, runs[-1])
    assert history.merge_into_fact(path, newest) == [] and store.latest(spark, path) == version
    one = newest.limit(1).withColumn("total_discharges", F.lit(-1))
    [bucket] = history.merge_into_fact(path, one)
    parts = store.latest(spark, path).parts
    assert {part for part in parts if parts[part] != version.parts[part]} == {str(bucket)}
    after = store.read(spark, path)
    assert after.count() == merged.count() and after.where("total_discharges = -1").count() == 1


def test_only_changed_runs_are_staged_again(spark, medium_dir):
    paths = jobs.raw_warehouse(spark, medium_dir, "staging-test")
    raw, staged = paths["inpatient"], paths["work"] + "/staged"
    runs = run_list(loads.read_raw_table(spark, raw), "_run_date")
    assert stage_changed_runs(spark, raw, staged) == runs
    rows = loads.read_raw_table(spark, raw).where(F.col("_run_date") == runs[0]).limit(3)
    store.write_raw(rows, raw)
    store.write_raw(rows.withColumn("_run_date", F.lit("2031-01-01")), raw)
    assert stage_changed_runs(spark, raw, staged) == [runs[0], "2031-01-01"]
    assert stage_changed_runs(spark, raw, staged) == []
    assert same_rows(store.read(spark, staged).drop("_run_date"), stg_inpatient_charges(loads.read_raw_table(spark, raw)))
    store.roll_back(spark, raw, 1)
    assert stage_changed_runs(spark, raw, staged) == [runs[0]]
    assert same_rows(store.read(spark, staged).drop("_run_date"), stg_inpatient_charges(loads.read_raw_table(spark, raw)))


def test_newest_hospital_rows_follow_changed_runs(spark, medium_dir):
    paths = jobs.raw_warehouse(spark, medium_dir, "newest-rows-test")
    raw, newest = paths["hospital_info"], paths["work"] + "/newest"
    runs = run_list(loads.read_raw_table(spark, raw), "_run_date")

    def merged(read):
        assert merge_hospital_runs(spark, raw, newest) == read
        assert same_rows(merged_hospital_info(spark, newest), stg_hospital_info(loads.read_raw_table(spark, raw)))

    merged(runs)
    merged([])
    few = loads.read_raw_table(spark, raw).where(F.col("_run_date") == runs[-1]).limit(5)
    store.write_raw(few.withColumn("_run_date", F.lit("2031-01-01")), raw)
    merged(["2031-01-01"])
    before = store.latest(spark, raw).number
    store.write_raw(few.limit(2).withColumn("_run_date", F.lit("2031-01-01")), raw)
    merged(["2031-01-01"])
    store.write_raw(few, raw)
    merged([*runs, "2031-01-01"])
    store.roll_back(spark, raw, before - 1)
    merged([*runs])
    assert merged_hospital_info(spark, newest).columns == STG_HOSPITAL_COLUMNS


def test_rules_are_checked_in_changed_runs_only(spark, medium_dir, tmp_path):
    paths = jobs.raw_warehouse(spark, medium_dir, "rule-counts-test")
    pages = tables.read_table(spark, medium_dir, tables.LANDED_PAGES)
    manifests = tables.read_table(spark, medium_dir, tables.LANDING_MANIFESTS)
    root = str(tmp_path / "marts")

    def refreshed():
        found = monthly_refresh(pages, manifests, paths, root, str(tmp_path / "work"), strict=False).quality
        wh = Warehouse(*(loads.read_raw_table(spark, paths[name]) for name in ("inpatient", "hospital_info")))
        assert same_rows(found, run_quality_assertions(wh)) and found.count() == 21

    refreshed()
    assert count_rule_failures(spark, paths, root) == dict.fromkeys(
        ["raw_inpatient_charges", "raw_hospital_info", "stg_inpatient_charges"], [])
    broken = loads.read_raw_table(spark, paths["inpatient"]).limit(4).withColumn("drg_cd", F.lit(None).cast("string"))
    store.write_raw(broken.withColumn("_run_date", F.lit("2001-01-01")), paths["inpatient"])
    assert count_rule_failures(spark, paths, root)["raw_inpatient_charges"] == ["2001-01-01"]
    refreshed()


def test_an_undone_refresh_leaves_every_table_as_it_was(spark, medium_dir):
    found = jobs.roll_back_refresh(spark, medium_dir)
    reports = {v: found.where(F.col("version") == v).drop("version") for v in ("refreshed", "rolled_back")}
    assert same_rows(reports["rolled_back"], jobs.warehouse(spark, medium_dir).report)
    assert same_rows(reports["refreshed"], jobs.monthly_refresh(spark, medium_dir))
    assert not same_rows(reports["refreshed"], reports["rolled_back"])


def test_monthly_refresh_publishes_then_fails_on_broken_rules(spark, medium_dir, tmp_path):
    paths = jobs.raw_warehouse(spark, medium_dir, "refresh-test")
    pages = tables.read_table(spark, medium_dir, tables.LANDED_PAGES)
    manifests = tables.read_table(spark, medium_dir, tables.LANDING_MANIFESTS)
    marts_root = str(tmp_path / "marts")
    with pytest.raises(QualityFailure):
        monthly_refresh(pages, manifests, paths, marts_root, str(tmp_path / "work"), strict=True)
    published = open_warehouse(spark, marts_root).report
    expected = Warehouse(loads.read_raw_table(spark, paths["inpatient"]),
                         loads.read_raw_table(spark, paths["hospital_info"])).report
    assert same_rows(published, expected)
    results = store.read(spark, f"{marts_root}/quality_results")
    assert results.count() == 21 and results.where(~F.col("passed")).count() > 0
    assert spark.table("quality_results").count() == 21
    assert same_rows(spark.table("rpt_charge_variation"), published)


def test_monthly_refresh_rerun_gives_the_same_report(spark, medium_dir):
    first = jobs.monthly_refresh(spark, medium_dir)
    second = jobs.monthly_refresh(spark, medium_dir)
    assert same_rows(first, second)
