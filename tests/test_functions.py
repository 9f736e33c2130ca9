"""Column expressions: exact rounding, strict casts and domain helpers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chargewise.functions import domain, exact
from chargewise.plans.staging import INPATIENT_SOURCE_COLUMNS, stg_inpatient_charges


def test_mean_is_rounded_once(spark):
    # 10,000 values of 0.01 and 10,001 zeros: the exact mean is just under 0.005.
    rows = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "x decimal(12,2)")
    out = df.agg(exact.mean_rounded("x", 2, "decimal(12,2)").alias("m")).first()["m"]
    assert out == Decimal("0.00")


@pytest.mark.parametrize("num,den,places,expected", [
    (1, 3, 2, "0.33"), (2, 3, 2, "0.67"), (1, 8, 2, "0.13"), (-1, 8, 2, "-0.13"), (1, -8, 2, "-0.13"),
    (5, 2, 0, "3"), (-5, 2, 0, "-3"), (0, 7, 1, "0.0"), (7, 0, 2, None), (None, 3, 2, None),
])
def test_round_div_half_away_from_zero(spark, num, den, places, expected):
    as_dec = (lambda v: None if v is None else Decimal(v))
    df = spark.createDataFrame([(as_dec(num), as_dec(den))], "n decimal(20,2), d decimal(20,2)")
    got = df.select(exact.round_div("n", "d", places, f"decimal(20,{places})").alias("r")).first()["r"]
    assert got == (None if expected is None else Decimal(expected))


def test_weighted_mean_skips_rows_missing_either_side(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 1), (Decimal("20.00"), 3), (None, 5), (Decimal("99.00"), None)],
                               "v decimal(12,2), w int")
    got = df.agg(exact.weighted_mean_rounded("v", "w", 2, "decimal(12,2)").alias("m")).first()["m"]
    assert got == Decimal("17.50")


def staged(spark, **values):
    """One raw inpatient record with the given texts, staged."""
    row = {**dict.fromkeys(INPATIENT_SOURCE_COLUMNS), "_run_date": "2026-01-01", **values}
    raw = spark.createDataFrame([tuple(row.values())], ", ".join(f"{name} string" for name in row))
    return stg_inpatient_charges(raw).first()


@pytest.mark.parametrize("text,cents", [("1.005", "1.01"), ("-1.005", "-1.01"), ("20417.90499", "20417.90"), (" 12 ", "12.00")])
def test_staged_amounts_round_half_away_from_zero(spark, text, cents):
    assert staged(spark, avg_submtd_cvrd_chrg=text).avg_submitted_charge == Decimal(cents)


@pytest.mark.parametrize("column,text", [("avg_submtd_cvrd_chrg", ""), ("avg_tot_pymt_amt", "1,000"),
                                         ("avg_mdcr_pymt_amt", "9999999999.995"), ("avg_submtd_cvrd_chrg", "NaN"),
                                         ("tot_dschrgs", "11.0"), ("_run_date", "2026")])
def test_malformed_text_fails_staging(spark, column, text):
    with pytest.raises(Exception):
        staged(spark, **{column: text})


def test_staged_integers_accept_outer_blanks(spark):
    assert staged(spark, tot_dschrgs=" 11 ").total_discharges == 11


@pytest.mark.parametrize("rating,tier", [(5, "High"), (4, "High"), (3, "Average"), (2, "Low"), (0, "Low"),
                                         (6, "High"), (None, "Not Rated")])
def test_rating_tier(spark, rating, tier):
    df = spark.createDataFrame([(rating,)], "r int")
    assert df.select(domain.rating_tier("r")).first()[0] == tier


@pytest.mark.parametrize("desc,prefix", [("ECMO OR TRACH", "ECMO"), ("PSYCHOSES", "PSYCHOSE"), ("", ""),
                                         (" LEADING", ""), ("A", ""), (None, None)])
def test_drg_prefix(spark, desc, prefix):
    df = spark.createDataFrame([(desc,)], "d string")
    assert df.select(domain.drg_prefix("d")).first()[0] == prefix


def test_surrogate_key_matches_published_hash_and_separates_nulls(spark):
    df = spark.createDataFrame([("010001", "003"), ("a", None), (None, "a")], "c string, d string")
    keys = [r[0] for r in df.select(domain.surrogate_key("c", "d")).collect()]
    assert keys[0] == "6157879f7889a688f8040a1193234e6e"
    assert keys[1] != keys[2]


@pytest.mark.parametrize("code,area", [("1", "metro"), ("3.2", "metro"), ("4", "micro"), ("7.1", "small_town"),
                                       ("10", "rural"), ("10.6", "rural"), ("99", "unknown"), (None, "unknown"),
                                       ("x", "unknown")])
def test_ruca_area(spark, code, area):
    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(domain.ruca_area("c")).first()[0] == area


@pytest.mark.parametrize("pct,bucket", [(Decimal("0.00"), "00-10"), (Decimal("9.99"), "00-10"),
                                        (Decimal("10.00"), "10-20"), (Decimal("99.99"), "90-100"),
                                        (Decimal("100.00"), "100+"), (Decimal("-0.01"), "negative"),
                                        (None, "unknown")])
def test_pct_bucket(spark, pct, bucket):
    df = spark.createDataFrame([(pct,)], "p decimal(19,2)")
    assert df.select(domain.pct_bucket("p")).first()[0] == bucket


def test_round_div_stays_exact_for_large_sums(spark):
    df = spark.createDataFrame([(Decimal("9999999999.99"),)] * 3, "x decimal(12,2)")
    got = df.agg(exact.mean_rounded(F.col("x"), 2, "decimal(12,2)")).first()[0]
    assert got == Decimal("9999999999.99")
