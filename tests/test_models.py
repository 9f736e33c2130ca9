"""Models and approximate queries: exactness against brute force, and their bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chargewise import jobs, tables
from chargewise.plans import models
from chargewise.plans.markets import patient_ratings


def test_price_index_matches_least_squares(spark, medium_dir):
    wh = jobs.warehouse(spark, medium_dir)
    rows = models.largest_connected_set(models.price_rows(wh.fact)).toPandas()
    got = models.hospital_price_index(wh).toPandas()
    hs, cs = sorted(rows.provider_ccn.unique()), sorted(rows.drg_code.unique())
    hi, ci = {h: i for i, h in enumerate(hs)}, {c: i for i, c in enumerate(cs)}
    x = np.zeros((len(rows), len(hs) + len(cs)))
    for k, (h, c) in enumerate(zip(rows.provider_ccn, rows.drg_code)):
        x[k, hi[h]] = 1
        x[k, len(hs) + ci[c]] = 1
    sol = np.linalg.lstsq(x, rows.y.values, rcond=None)[0]
    a, b = sol[:len(hs)], sol[len(hs):]
    n_d = np.array([(rows.drg_code == c).sum() for c in cs], float)
    a = a + (n_d @ b) / n_d.sum()
    expected = pd.DataFrame({"provider_ccn": hs, "ref": np.exp(a)})
    merged = got.merge(expected, on="provider_ccn")
    assert len(merged) == len(got) == len(hs)
    assert np.max(np.abs(merged.price_index - merged.ref) / merged.ref) < 1e-7


def test_price_index_fits_only_the_largest_connected_set(spark):
    rows = spark.createDataFrame(
        [("h1", "d1", 100.0), ("h1", "d2", 200.0), ("h2", "d2", 220.0), ("h3", "d9", 50.0)],
        "provider_ccn string, drg_code string, avg_submitted_charge double").withColumn(
        "y", F.log("avg_submitted_charge"))
    kept = {r["provider_ccn"] for r in models.largest_connected_set(rows).collect()}
    assert kept == {"h1", "h2"}


def test_price_index_recovers_effects_over_thousands_of_codes(spark):
    # Made-up charges without noise: hospital i lies i hundredths above hospital 0.
    rng = np.random.default_rng(5)
    rows = [(f"h{h:02d}", f"d{c}", h / 100 + c % 17) for h in range(30) for c in rng.choice(6000, 900, replace=False).tolist()]
    assert len({code for _, code, _ in rows}) > 5000
    fitted = models.fit_price_index(spark.createDataFrame(rows, "provider_ccn string, drg_code string, y double"))
    effects = [r["a"] for r in fitted.orderBy("provider_ccn").collect()]
    assert np.allclose(np.array(effects) - effects[0], np.arange(30) / 100, atol=1e-8)


def test_price_index_of_a_single_code_is_the_charge(spark):
    rows = spark.createDataFrame([("h1", "d1", 0.1), ("h1", "d1", 0.2), ("h2", "d1", 0.7)],
                                 "provider_ccn string, drg_code string, y double")
    effects = {r["provider_ccn"]: r["a"] for r in models.fit_price_index(rows).collect()}
    assert effects == pytest.approx({"h1": 0.15, "h2": 0.7})
    assert models.fit_price_index(rows.limit(0)).count() == 0


def test_payment_model_beats_procedure_group_means(spark, medium_dir):
    predictions = jobs.predict_medicare_payment(spark, medium_dir)
    ratio = models.payment_error_ratio(predictions).first()["ratio"]
    assert ratio <= 0.9
    expected = jobs.warehouse(spark, medium_dir).fact_hospital.where("avg_medicare_payment is not null").count()
    assert predictions.count() == expected


def test_star_rating_model_learns_a_pricing_signal_on_held_out_hospitals(spark):
    # Made-up profiles whose rating follows the price level, so a working model must find it.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(600):
        level = float(rng.normal())
        rating = int(np.clip(np.floor((level + 2.5) / 1.0), 1, 5))
        rows.append((f"h{i:04d}", level, float(rng.normal()), float(rng.normal()), float(rng.normal()),
                     float(rng.uniform(10, 40)), rating))
    data = spark.createDataFrame(rows, "provider_ccn string, " + ", ".join(f"{c} double" for c in
                                 models.PROFILE_FEATURES) + ", patient_rating int")
    train, test = data.randomSplit([0.7, 0.3], seed=3)
    scored = models.score_star_rating(models.fit_star_rating(train), test)
    accuracy = scored.where("actual_rating = predicted_rating").count() / scored.count()
    assert accuracy > 0.8


def test_star_ratings_of_held_out_hospitals_are_predicted_better_than_by_the_commonest(spark, medium_dir):
    survey = tables.read_table(spark, medium_dir, tables.RAW_PATIENT_SURVEY)
    data = models.star_rating_data(jobs.warehouse(spark, medium_dir), patient_ratings(survey)).dropna()
    train, test = data.where("abs(hash(provider_ccn)) % 3 > 0"), data.where("abs(hash(provider_ccn)) % 3 = 0")
    scored = models.score_star_rating(models.fit_star_rating(train), test).cache()
    commonest = scored.groupBy("actual_rating").count().agg(F.max("count")).first()[0]
    assert scored.where("actual_rating = predicted_rating").count() > 1.2 * commonest


def test_star_rating_scores_every_hospital_with_charges(spark, medium_dir):
    scored = jobs.predict_star_rating(spark, medium_dir)
    profiles = models.hospital_profiles(jobs.warehouse(spark, medium_dir))
    assert scored.count() == profiles.count()
    assert scored.where("predicted_rating between 1 and 5").count() == scored.count()


def test_peer_clusters_cover_every_hospital(spark, medium_dir):
    clusters = jobs.hospital_peer_clusters(spark, medium_dir)
    hospitals = jobs.warehouse(spark, medium_dir).fact.where("provider_ccn is not null and avg_submitted_charge > 0")
    assert clusters.count() == hospitals.select("provider_ccn").distinct().count()
    assert clusters.select("cluster").distinct().count() > 1


def test_anomaly_scores_rank_the_fixed_rule_outliers_high(spark, medium_dir):
    scores = jobs.charge_anomaly_scores(spark, medium_dir)
    outliers = jobs.outlier_hospitals(spark, medium_dir)
    assert scores.count() == jobs.warehouse(spark, medium_dir).fact_hospital.where("avg_submitted_charge > 0").count()
    keys = ["drg_code", "state", "avg_submitted_charge"]
    chosen = scores.join(outliers.select(*keys), keys, "left_semi")
    cutoff = scores.approxQuantile("anomaly_score", [0.9], 0.001)[0]
    # The robust score and the mean-based rule disagree in wide-spread groups; most rule hits still rank high.
    assert chosen.where(F.col("anomaly_score") > cutoff).count() >= 0.75 * chosen.count() > 0


def test_approximate_hospitals_within_five_percent(spark, medium_dir):
    approx = jobs.approx_hospitals_per_drg_state(spark, medium_dir)
    exact = jobs.warehouse(spark, medium_dir).fact_hospital.groupBy("drg_code", "state").agg(
        F.count_distinct("provider_ccn").alias("exact"))
    joined = approx.join(exact, [approx.drg_code.eqNullSafe(exact.drg_code), approx.state.eqNullSafe(exact.state)])
    assert joined.count() == exact.count() == approx.count()
    assert joined.where(F.abs(F.col("hospitals") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approximate_median_rank_error(spark, medium_dir):
    approx = {r["drg_code"]: r for r in jobs.approx_median_charge_per_drg(spark, medium_dir).collect()}
    fact = jobs.warehouse(spark, medium_dir).fact.where("drg_code is not null and avg_submitted_charge is not null")
    values = fact.groupBy("drg_code").agg(F.sort_array(F.collect_list("avg_submitted_charge")).alias("v")).collect()
    for r in values:
        v = r["v"]
        n = len(v)
        got = approx[r["drg_code"]]
        assert got["n"] == n
        positions = [i + 1 for i, x in enumerate(v) if x == got["median_charge"]]
        assert positions and min(abs(p - n / 2) for p in positions) <= 0.01 * n + 1


def test_approximate_profile_within_two_percent(spark, medium_dir):
    approx = jobs.approx_raw_profile(spark, medium_dir).first()
    exact = jobs.raw_inpatient_profile(spark, medium_dir).first()
    assert approx["total_rows"] == exact["total_rows"]
    assert (approx["first_run_date"], approx["last_run_date"]) == (exact["first_run_date"], exact["last_run_date"])
    for c in ("hospitals", "drgs"):
        assert abs(approx[c] - exact[c]) <= 0.02 * exact[c]


@pytest.mark.parametrize("name", ["hospital_price_index", "charge_anomaly_scores"])
def test_models_run_on_odd_rows(spark, name):
    import os
    from tests.conftest import data_root
    assert getattr(jobs, name)(spark, os.path.join(data_root(), "odd")).count() > 0
