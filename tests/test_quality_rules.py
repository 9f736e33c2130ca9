"""The declared rules pass on clean data, and each fails on a fault made up to break it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargewise.plans import quality
from chargewise.plans.marts import Warehouse
from tests.test_warehouse_case import wh  # the hand-computed warehouse fixture

# Made-up faults: (description, change to raw inpatient rows, change to raw hospital rows, rules expected to fail)
FAULTS = [
    ("null hospital id", lambda r: r.withColumn("rndrng_prvdr_ccn", F.when(F.col("drg_cd") == "004", None)
                                                 .otherwise(F.col("rndrng_prvdr_ccn"))), None,
     {("raw_inpatient_charges", "rndrng_prvdr_ccn", "not_null"), ("stg_inpatient_charges", "provider_ccn", "not_null"),
      ("dim_hospital", "provider_ccn", "not_null")}),
    ("null procedure code", lambda r: r.withColumn("drg_cd", F.when(F.col("drg_cd") == "004", None)
                                                    .otherwise(F.col("drg_cd"))), None,
     {("raw_inpatient_charges", "drg_cd", "not_null"), ("stg_inpatient_charges", "drg_code", "not_null")}),
    ("negative discharges", lambda r: r.withColumn("tot_dschrgs", F.lit("-1")), None,
     {("stg_inpatient_charges", "total_discharges", "expression"),
      ("fact_procedure_charges", "total_discharges", "expression")}),
    ("null discharges", lambda r: r.withColumn("tot_dschrgs", F.lit(None).cast("string")), None,
     {("stg_inpatient_charges", "total_discharges", "not_null")}),
    ("zero charge", lambda r: r.withColumn("avg_submtd_cvrd_chrg", F.lit("0")), None,
     {("stg_inpatient_charges", "avg_submitted_charge", "expression"),
      ("fact_procedure_charges", "avg_submitted_charge", "expression")}),
    ("null charge", lambda r: r.withColumn("avg_submtd_cvrd_chrg", F.lit(None).cast("string")), None,
     {("stg_inpatient_charges", "avg_submitted_charge", "not_null")}),
    ("zero Medicare payment", lambda r: r.withColumn("avg_mdcr_pymt_amt", F.lit("0.00")), None,
     {("stg_inpatient_charges", "avg_medicare_payment", "expression")}),
    ("null Medicare payment", lambda r: r.withColumn("avg_mdcr_pymt_amt", F.lit(None).cast("string")), None,
     {("stg_inpatient_charges", "avg_medicare_payment", "not_null")}),
    ("second name spelling", lambda r: r.unionByName(r.where("rndrng_prvdr_ccn = '010002'").withColumn(
        "rndrng_prvdr_org_name", F.lit("Other name"))), None,
     {("dim_hospital", "provider_ccn", "unique"), ("fact_procedure_charges", "charge_id", "unique")}),
    ("null facility id", None, lambda i: i.unionByName(i.limit(1).withColumn("facility_id", F.lit(None).cast("string"))),
     {("raw_hospital_info", "facility_id", "not_null"), ("stg_hospital_info", "provider_ccn", "not_null")}),
    ("rating out of range", None, lambda i: i.withColumn("hospital_overall_rating", F.when(
        F.col("hospital_overall_rating") == "5", "6").otherwise(F.col("hospital_overall_rating"))),
     {("stg_hospital_info", "overall_rating", "accepted_values")}),
]


def failing(warehouse: Warehouse) -> set:
    rows = quality.run_quality_assertions(warehouse).collect()
    assert len(rows) == 21
    return {(r["model"], r["column_name"], r["rule"]) for r in rows if not r["passed"]}


def test_clean_data_passes_every_rule(wh):
    assert failing(wh) == set()


@pytest.mark.parametrize("fault", FAULTS, ids=[f[0] for f in FAULTS])
def test_each_rule_fails_on_its_fault(wh, fault):
    _name, change_inpatient, change_info, expected = fault
    raw_inpatient = change_inpatient(wh.raw_inpatient) if change_inpatient else wh.raw_inpatient
    raw_info = change_info(wh.raw_hospital_info) if change_info else wh.raw_hospital_info
    assert failing(Warehouse(raw_inpatient, raw_info)) == expected


def test_a_malformed_total_payment_does_not_stop_the_quarantine(wh):
    passing, quarantined = quality.split_newest_run(wh.raw_inpatient.withColumn("avg_tot_pymt_amt", F.lit("n/a")))
    clean, faulty = quality.split_newest_run(wh.raw_inpatient)
    assert passing.where("avg_total_payment IS NULL").count() == clean.count() > 0
    assert quarantined.count() == faulty.count()
