"""Statistical models over the charge fact: a case-mix adjusted hospital price
index, a Medicare payment model, hospital peer clusters, a star-rating model
and charge anomaly scores.

All row-level work runs in Spark (aggregations, joins and Spark ML). Only model
coefficients and single sums reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.operators.components import connected_components
from chargewise.plans.marts import Warehouse
from chargewise.session import shared_root

CHARGE = "avg_submitted_charge"

# State peers that the national peers of a procedure count for in an anomaly score.
NATIONAL_PEERS = 4
# Steps without progress after which the price-index solver gives up.
STALLED_STEPS = 200


# --- Hospital price index ----------------------------------------------------------------------

def price_rows(fact: DataFrame) -> DataFrame:
    """Distinct (hospital, code, charge) rows with a positive charge, and log charge."""
    rows = (fact.where(F.col("provider_ccn").isNotNull() & F.col("drg_code").isNotNull()
                       & F.col(CHARGE).isNotNull() & (F.col(CHARGE) > 0))
            .select("provider_ccn", "drg_code", CHARGE).distinct())
    return rows.withColumn("y", F.log(F.col(CHARGE).cast("double")))


def largest_connected_set(rows: DataFrame) -> DataFrame:
    """Rows of the largest set of hospitals and codes linked through shared rows.

    Size counts hospitals plus codes; a tie goes to the set holding the
    smallest hospital id.
    """
    labels = connected_components(rows.select("provider_ccn", "drg_code"), "provider_ccn", "drg_code")
    labelled = rows.join(labels, "provider_ccn")
    sizes = labelled.groupBy("component").agg(
        (F.count_distinct("provider_ccn") + F.count_distinct("drg_code")).alias("_size"))
    best = sizes.orderBy(F.desc("_size"), "component").limit(1)
    return labelled.join(best.select("component"), "component").drop("component")


def _with_product(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """``codes`` with ``product``: the normal equations' matrix times ``direction``."""
    means = (pairs.join(codes.select("drg_code", "direction"), "drg_code").groupBy("provider_ccn")
             .agg((F.sum(F.col("n") * F.col("direction")) / F.first("hospital_rows")).alias("mean")))
    spread = pairs.join(means, "provider_ccn").groupBy("drg_code").agg(F.sum(F.col("n") * F.col("mean")).alias("spread"))
    return codes.join(spread, "drg_code").withColumn("product", F.col("code_rows") * F.col("direction") - F.col("spread"))


def fit_price_index(rows: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Least-squares fit of ``y = a[hospital] + b[code]``; returns per-hospital effects.

    The hospital effects are eliminated, leaving the normal equations of the
    code effects, ``M b = r`` with ``M = diag(n_d) - N' diag(1/n_h) N``. That
    system is solved by conjugate gradients, preconditioned with the diagonal
    of ``M`` (the code counts vary by orders of magnitude between a common
    and a rare procedure group). All vectors are columns of a table with one
    row per code; each step multiplies by two aggregations (per hospital, then
    per code) and is checkpointed. The steps end when the residual is below
    ``tolerance`` times the size of the summed charges, and a solver that stops
    making progress raises. The code effects are then shifted so that their
    row-weighted sum is zero, and each hospital effect is the mean over its
    rows of ``y - b``.
    """
    shared_root(rows.sparkSession)
    counts = rows.groupBy("provider_ccn", "drg_code").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    hospitals = counts.groupBy("provider_ccn").agg(F.sum("n").alias("hospital_rows"), F.sum("y").alias("hospital_y"))
    pairs = counts.join(hospitals, "provider_ccn").checkpoint()

    n, residual, diagonal = F.col("n"), F.col("residual"), F.col("diagonal")
    own = F.col("code_rows") - F.col("own")
    codes = (pairs.groupBy("drg_code").agg(
        F.sum("n").alias("code_rows"), F.sum(n * n / F.col("hospital_rows")).alias("own"), F.sum(F.abs("y")).alias("size"),
        F.sum(F.col("y") - n * F.col("hospital_y") / F.col("hospital_rows")).alias("residual"))
        .withColumn("diagonal", F.when(own > 1e-12, own).otherwise(1.0))
        .select("drg_code", "code_rows", "diagonal", "size", F.lit(0.0).alias("effect"), "residual",
                (residual / diagonal).alias("direction"))).checkpoint()

    left, scaled = F.sum(residual * residual).alias("left"), F.sum(residual * residual / diagonal).alias("scaled")
    at = codes.agg(left, scaled, F.sum(F.col("size") * F.col("size")).alias("size")).first()
    enough = tolerance ** 2 * (at["size"] or 0.0)
    least, stalled = at["left"], 0
    while (at["left"] or 0.0) > enough:
        moved = _with_product(pairs, codes).checkpoint()
        step = at["scaled"] / moved.agg(F.sum(F.col("direction") * F.col("product"))).first()[0]
        moved = moved.withColumn("effect", F.col("effect") + step * F.col("direction")).withColumn(
            "residual", residual - step * F.col("product"))
        before, at = at, moved.agg(left, scaled).first()
        codes = moved.select("drg_code", "code_rows", "diagonal", "effect", "residual", (
            residual / diagonal + at["scaled"] / before["scaled"] * F.col("direction")).alias("direction"))
        least, stalled = (at["left"], 0) if at["left"] < least else (least, stalled + 1)
        if stalled == STALLED_STEPS:
            raise ArithmeticError(f"the price index did not converge: no progress in {STALLED_STEPS} steps")

    shift = codes.agg(F.sum(F.col("code_rows") * F.col("effect")) / F.sum("code_rows")).first()[0] or 0.0
    return (pairs.join(codes.select("drg_code", "effect"), "drg_code").groupBy("provider_ccn")
            .agg(F.sum("n").alias("rows"), (F.sum(F.col("y") - n * (F.col("effect") - shift)) / F.sum("n")).alias("a")))


def hospital_price_index(wh: Warehouse) -> DataFrame:
    """Case-mix adjusted price level per hospital: ``exp`` of its fitted effect."""
    rows = largest_connected_set(price_rows(wh.fact))
    effects = fit_price_index(rows)
    return effects.select("provider_ccn", F.col("rows").cast("bigint"), F.exp("a").alias("price_index"))


# --- Medicare payment model --------------------------------------------------------------------

PAYMENT_FEATURES = ["drg_code", "state", "rating_tier"]


def payment_rows(wh: Warehouse) -> DataFrame:
    """Fact rows joined to the hospital dimension that have a Medicare payment."""
    return (wh.fact_hospital.where(F.col("avg_medicare_payment").isNotNull())
            .select("charge_id", "provider_ccn", "drg_code", "state", "rating_tier", CHARGE, "total_discharges",
                    "avg_medicare_payment"))


def predict_medicare_payment(wh: Warehouse) -> DataFrame:
    """Estimate Medicare payment from procedure group, state, tier, charge and volume.

    A linear model on the log scale: log payment against one-hot procedure
    group, state and rating tier, log charge and log discharges, fitted by
    Spark ML. Missing categories and non-positive amounts get their own
    indicator instead of being dropped.
    """
    rows = payment_rows(wh)
    prepared = rows.select(
        "*",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(f"_{c}") for c in PAYMENT_FEATURES],
        F.when(F.col(CHARGE) > 0, F.log(F.col(CHARGE).cast("double"))).otherwise(0.0).alias("_log_charge"),
        F.when(F.col(CHARGE) > 0, 0.0).otherwise(1.0).alias("_no_charge"),
        F.log1p(F.greatest(F.coalesce(F.col("total_discharges"), F.lit(0)), F.lit(0)).cast("double"))
        .alias("_log_volume"),
        F.when(F.col("avg_medicare_payment") > 0,
               F.log(F.col("avg_medicare_payment").cast("double"))).alias("_label"),
    )
    indexers = [StringIndexer(inputCol=f"_{c}", outputCol=f"_{c}_idx", handleInvalid="keep")
                for c in PAYMENT_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in PAYMENT_FEATURES],
                            outputCols=[f"_{c}_vec" for c in PAYMENT_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"_{c}_vec" for c in PAYMENT_FEATURES]
                                + ["_log_charge", "_no_charge", "_log_volume"], outputCol="_features")
    regression = LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                                  regParam=1e-6, maxIter=200, solver="normal")
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, regression])
    model = pipeline.fit(prepared.where(F.col("_label").isNotNull()))
    scored = model.transform(prepared)
    return scored.select("charge_id", "provider_ccn", "drg_code",
                         F.col("avg_medicare_payment").alias("actual"), F.exp("_pred").alias("predicted"))


def payment_error_ratio(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of the model over that of each code's mean payment."""
    baseline = predictions.groupBy("drg_code").agg(F.avg(F.col("actual").cast("double")).alias("_m"))
    joined = predictions.join(baseline, "drg_code")
    return joined.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual").cast("double"))).alias("model_mae"),
        F.avg(F.abs(F.col("_m") - F.col("actual").cast("double"))).alias("baseline_mae"),
    ).withColumn("ratio", F.col("model_mae") / F.col("baseline_mae"))


# --- Hospital pricing profiles, peers, ratings and anomalies -----------------------------------

def hospital_profiles(wh: Warehouse) -> DataFrame:
    """Per hospital: price level, case mix, breadth, volume and Medicare share.

    Price level is the mean log ratio of the hospital's charges to the
    national mean charge of the same code; case mix is the discharge-weighted
    mean of those national means (on the log scale).
    """
    fact = wh.fact.where(F.col("provider_ccn").isNotNull() & F.col("drg_code").isNotNull()
                         & (F.col(CHARGE) > 0))
    national = fact.groupBy("drg_code").agg(F.avg(F.log(F.col(CHARGE).cast("double"))).alias("_nat"))
    rows = fact.join(national, "drg_code")
    weight = F.greatest(F.coalesce(F.col("total_discharges"), F.lit(0)), F.lit(0)).cast("double")
    return rows.groupBy("provider_ccn").agg(
        F.avg(F.log(F.col(CHARGE).cast("double")) - F.col("_nat")).alias("price_level"),
        (F.sum(weight * F.col("_nat")) / F.greatest(F.sum(weight), F.lit(1.0))).alias("case_mix"),
        F.log(F.count_distinct("drg_code").cast("double")).alias("log_drgs"),
        F.log1p(F.sum(weight)).alias("log_discharges"),
        F.coalesce(F.avg(F.col("medicare_pct_of_charge").cast("double")), F.lit(0.0)).alias("medicare_pct"),
    )


PROFILE_FEATURES = ["price_level", "case_mix", "log_drgs", "log_discharges", "medicare_pct"]


def hospital_peer_clusters(wh: Warehouse, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means peer groups of hospitals on standardised pricing profiles."""
    profiles = hospital_profiles(wh)
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    out = model.transform(profiles)
    return out.select("provider_ccn", F.col("cluster").cast("int"), *PROFILE_FEATURES)


def star_rating_data(wh: Warehouse, ratings: DataFrame) -> DataFrame:
    """Hospital pricing profiles with the patients' ``patient_rating`` (null when unrated)."""
    return hospital_profiles(wh).join(ratings, "provider_ccn", "left")


def fit_star_rating(rated: DataFrame, seed: int = 7):
    """A random forest from pricing profile to star rating, trained on ``rated`` hospitals."""
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                                    numTrees=50, maxDepth=5, seed=seed)
    train = rated.where(F.col("patient_rating").isNotNull()).withColumn(
        "_label", F.col("patient_rating").cast("double"))
    return Pipeline(stages=[assembler, forest]).fit(train)


def score_star_rating(model, hospitals: DataFrame) -> DataFrame:
    scored = model.transform(hospitals)
    return scored.select("provider_ccn", F.col("patient_rating").alias("actual_rating"),
                         F.col("_pred").cast("int").alias("predicted_rating"),
                         F.col("patient_rating").isNotNull().alias("rated"))


def predict_star_rating(wh: Warehouse, ratings: DataFrame, seed: int = 7) -> DataFrame:
    """Patients' star rating predicted from a hospital's pricing profile.

    The model is trained on the hospitals in ``ratings`` (``provider_ccn``,
    ``patient_rating``) and scores every hospital with charges; ``rated`` tells which had a rating.
    """
    data = star_rating_data(wh, ratings)
    return score_star_rating(fit_star_rating(data, seed), data)


def charge_anomaly_scores(wh: Warehouse, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Robust z-score of each charge against hospitals of the same code.

    The score is the log charge's distance from the peers' median in units of
    their scaled median absolute deviation. Both are means of the state's and
    the nation's values, where the state weighs as many charges as it has and
    the nation ``NATIONAL_PEERS``: a state with few charges leans on national
    peers, one with many on its own. Medians are ``percentile_approx``
    aggregates, computed partially before the shuffle, so a dominant procedure
    group does not end up in one task.
    """
    rows = (wh.fact_hospital.where(F.col(CHARGE) > 0)
            .select("charge_id", "provider_ccn", "drg_code", "state", CHARGE)
            .withColumn("_y", F.log(F.col(CHARGE).cast("double"))))

    def peer_stats(keys: list[str], prefix: str) -> DataFrame:
        med = rows.groupBy(*keys).agg(F.percentile_approx("_y", 0.5, accuracy).alias(f"{prefix}_med"),
                                      F.count(F.lit(1)).alias(f"{prefix}_n"))
        dev = rows.join(med, keys).groupBy(*keys).agg(
            F.percentile_approx(F.abs(F.col("_y") - F.col(f"{prefix}_med")), 0.5, accuracy).alias(f"{prefix}_mad"))
        return med.join(dev, keys)

    state = peer_stats(["drg_code", "state"], "_s")
    nation = peer_stats(["drg_code"], "_n")
    joined = rows.join(state, ["drg_code", "state"], "left").join(nation, "drg_code", "left")
    weight = F.coalesce(F.col("_s_n") / (F.col("_s_n") + NATIONAL_PEERS), F.lit(0.0))

    def pooled(name: str) -> Column:
        national = F.col(f"_n_{name}")
        return national + weight * (F.coalesce(f"_s_{name}", national) - national)

    score = (F.col("_y") - pooled("med")) / F.greatest(pooled("mad") * 1.4826, F.lit(0.01))
    return joined.select(
        "charge_id", "provider_ccn", "drg_code", "state", CHARGE,
        F.exp(pooled("med")).alias("peer_median_charge"),
        weight.alias("state_weight"),
        score.alias("anomaly_score"),
        (F.abs(score) > threshold).alias("is_anomaly"),
    )
