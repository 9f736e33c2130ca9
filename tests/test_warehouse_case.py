"""A small hand-computed warehouse: models and the four published analyses."""

from __future__ import annotations

from decimal import Decimal

import pytest

from chargewise.plans import analyses
from chargewise.plans.marts import Warehouse
from chargewise.plans.staging import HOSPITAL_SOURCE_COLUMNS, INPATIENT_SOURCE_COLUMNS

RUN = "2026-01-01"
DESCRIPTIONS = {"003": "ECMO OR TRACH", "004": "PSYCHOSES"}

# (ccn, state, drg, discharges, charge, total payment, medicare payment)
CHARGES = [
    ("010001", "CA", "003", "11", "738478.63636", "200000.005", "150000"),
    ("010002", "CA", "003", "20", "10000", "5000", "4000"),
    ("010003", "CA", "003", "20", "10000", "5000", "4000"),
    ("010004", "CA", "003", "20", "10000", "5000", "4000"),
    ("020001", "NV", "003", "12", "20000", "8000", "5000"),
    ("020001", "NV", "004", "5", "9000", "3000", "2250"),
]

# (facility, run, rating text)
RATINGS = [
    ("010001", "2025-12-01", "2"),
    ("010001", RUN, "5"),
    ("010002", RUN, "3"),
    ("010004", RUN, "Not Available"),
    ("020001", RUN, "1"),
]


@pytest.fixture(scope="module")
def wh(spark):
    inpatient = []
    for ccn, state, drg, dis, chg, tot, med in CHARGES:
        values = {
            "rndrng_prvdr_ccn": ccn, "rndrng_prvdr_org_name": f"Hospital {ccn}", "rndrng_prvdr_st": "1 Main St",
            "rndrng_prvdr_city": "Town", "rndrng_prvdr_state_abrvtn": state, "rndrng_prvdr_state_fips": "06",
            "rndrng_prvdr_zip5": "01234", "rndrng_prvdr_ruca": "1", "rndrng_prvdr_ruca_desc": "Metro",
            "drg_cd": drg, "drg_desc": DESCRIPTIONS[drg], "tot_dschrgs": dis, "avg_submtd_cvrd_chrg": chg,
            "avg_tot_pymt_amt": tot, "avg_mdcr_pymt_amt": med,
        }
        inpatient.append(tuple(values[c] for c in INPATIENT_SOURCE_COLUMNS) + ("page_0000.json", RUN, "t"))
    schema = ", ".join(f"{c} string" for c in INPATIENT_SOURCE_COLUMNS + ["_source_file", "_run_date", "_loaded_at"])
    raw_inpatient = spark.createDataFrame(inpatient, schema)
    info = []
    for fid, run, rating in RATINGS:
        values = {c: None for c in HOSPITAL_SOURCE_COLUMNS}
        values.update({"facility_id": fid, "facility_name": f"QUALITY {fid}", "hospital_overall_rating": rating,
                       "hospital_type": "Acute Care Hospitals", "emergency_services": "Yes"})
        info.append(tuple(values[c] for c in HOSPITAL_SOURCE_COLUMNS) + ("page_0000.json", run, "t"))
    schema = ", ".join(f"{c} string" for c in HOSPITAL_SOURCE_COLUMNS + ["_source_file", "_run_date", "_loaded_at"])
    return Warehouse(raw_inpatient, spark.createDataFrame(info, schema))


def test_dimension_tiers_and_names(wh):
    rows = wh.dim_hospital.orderBy("provider_ccn").collect()
    assert [r["rating_tier"] for r in rows] == ["High", "Average", "Not Rated", "Not Rated", "Low"]
    assert rows[0]["hospital_name"] == "QUALITY 010001"
    assert rows[2]["hospital_name"] == "Hospital 010003"


def test_drg_prefixes(wh):
    assert [r["drg_prefix"] for r in wh.dim_drg.orderBy("drg_code").collect()] == ["ECMO", "PSYCHOSE"]


def test_fact_first_row(wh):
    row = wh.fact.where("provider_ccn = '010001'").first()
    assert row["charge_id"] == "6157879f7889a688f8040a1193234e6e"
    assert row["avg_submitted_charge"] == Decimal("738478.64")
    assert row["est_total_revenue"] == Decimal("2200000.11")
    assert row["charge_to_payment_gap"] == Decimal("588478.64")
    assert row["medicare_pct_of_charge"] == Decimal("20.31")


def test_report_cells(wh):
    rows = wh.report.collect()
    assert len(rows) == 5
    cell = [r for r in rows if (r["drg_code"], r["state"], r["rating_tier"]) == ("003", "CA", "Not Rated")][0]
    assert (cell["hospital_count"], cell["total_discharges"]) == (2, 40)


def test_drg_charge_spread(wh):
    rows = {r["drg_code"]: r for r in analyses.drg_charge_spread(wh).collect()}
    assert (rows["003"]["national_volume"], rows["003"]["national_avg_charge"], rows["003"]["max_spread_usd"]) == (
        83, Decimal("194620"), Decimal("728479"))
    assert (rows["004"]["national_volume"], rows["004"]["national_avg_charge"], rows["004"]["max_spread_usd"]) == (
        5, Decimal("9000"), Decimal("0"))


def test_charge_by_rating_tier(wh):
    got = {r["rating_tier"]: (r["hospitals"], r["avg_charge"], r["avg_medicare_payment"], r["avg_medicare_pct"])
           for r in analyses.charge_by_rating_tier(wh).collect()}
    assert got == {
        "High": (1, Decimal("738479"), Decimal("150000"), Decimal("20.3")),
        "Low": (1, Decimal("14500"), Decimal("3625"), Decimal("25.0")),
        "Average": (1, Decimal("10000"), Decimal("4000"), Decimal("40.0")),
        "Not Rated": (2, Decimal("10000"), Decimal("4000"), Decimal("40.0")),
    }
    order = [r["rating_tier"] for r in analyses.charge_by_rating_tier(wh).collect()]
    assert order[0] == "High"


def test_most_expensive_states_counts_hospitals_not_cells(wh):
    got = {r["state"]: (r["hospitals"], r["avg_charge"], r["avg_medicare_pct"])
           for r in analyses.most_expensive_states(wh).collect()}
    assert got == {"CA": (4, Decimal("252826"), Decimal("33.4")), "NV": (1, Decimal("14500"), Decimal("25.0"))}


def test_outlier_hospitals(wh):
    rows = analyses.outlier_hospitals(wh).collect()
    assert [(r["drg_code"], r["state_avg"], r["ratio_to_state_avg"]) for r in rows] == [
        ("003", Decimal("192120"), Decimal("3.84"))]
    assert rows[0]["hospital_name"] == "QUALITY 010001"


def test_exactly_three_times_is_not_an_outlier(spark):
    from chargewise.plans import analyses as a
    rows = [("h1", "d", "S", Decimal("90.00")), ("h2", "d", "S", Decimal("10.00")),
            ("h3", "d", "S", Decimal("10.00")), ("h4", "d", "S", Decimal("10.00"))]
    df = spark.createDataFrame(rows, "provider_ccn string, drg_code string, state string, "
                                     "avg_submitted_charge decimal(12,2)")

    class Stub:
        fact_hospital = df.selectExpr("*", "'n' as hospital_name", "'c' as city", "1 as overall_rating")
        dim_drg = spark.createDataFrame([("d", "desc")], "drg_code string, drg_description string")

    assert a.outlier_hospitals(Stub()).count() == 0


def test_report_discharges_sum_to_fact_discharges(wh):
    from pyspark.sql import functions as F
    report = wh.report.agg(F.sum("total_discharges")).first()[0]
    fact = wh.fact.agg(F.sum("total_discharges")).first()[0]
    assert report == fact == 88


def test_null_spread_ranks_first(spark):
    rows = [("001", "A", 5, Decimal("10.00"), Decimal("1.00"), Decimal("9.00")),
            ("002", "B", 5, Decimal("10.00"), None, None)]
    report = spark.createDataFrame(rows, "drg_code string, drg_description string, total_discharges bigint, "
                                         "avg_charge decimal(12,2), min_charge decimal(12,2), "
                                         "max_charge decimal(12,2)")

    class Stub:
        pass

    stub = Stub()
    stub.report = report
    assert [r["drg_code"] for r in analyses.drg_charge_spread(stub).collect()] == ["002", "001"]


def test_all_runs_repeat_charge_ids_and_fail_uniqueness(spark, wh):
    from pyspark.sql import functions as F
    from chargewise.operators import checks
    older = wh.raw_inpatient.withColumn("_run_date", F.lit("2025-12-01"))
    both = Warehouse(wh.raw_inpatient.unionByName(older), wh.raw_hospital_info, runs="all")
    result = checks.evaluate({"fact_procedure_charges": both.fact},
                             [checks.unique("fact_procedure_charges", "charge_id")]).first()
    assert result["failures"] == 6 and not result["passed"]
    latest = Warehouse(wh.raw_inpatient.unionByName(older), wh.raw_hospital_info)
    assert latest.fact.count() == 6


def test_two_name_spellings_give_two_dimension_rows(spark, wh):
    from pyspark.sql import functions as F
    renamed = wh.raw_inpatient.where("rndrng_prvdr_ccn = '010003'").withColumn(
        "rndrng_prvdr_org_name", F.lit("Hospital 010003 Campus"))
    drift = Warehouse(wh.raw_inpatient.unionByName(renamed), wh.raw_hospital_info)
    assert drift.dim_hospital.where("provider_ccn = '010003'").count() == 2


def test_models_can_be_queried_by_name_in_sql(spark, wh):
    from chargewise.plans.marts import register_views
    names = register_views(wh, prefix="case_")
    assert "case_rpt_charge_variation" in names
    total = spark.sql("SELECT sum(total_discharges) AS n FROM case_rpt_charge_variation").first()["n"]
    assert total == 88
    tiers = {r["rating_tier"] for r in spark.sql("SELECT rating_tier FROM case_dim_hospital").collect()}
    assert tiers == {"High", "Average", "Low", "Not Rated"}
