"""What drives hospital prices, whether competition lowers them, and which hospitals are the best value.

Each function comes with a reference statement in SQL that states the same
result. Rows are summed before they are shuffled, and no hospital is compared
with all others: the best value follows from the lowest price in each cell of
two ratings, of which a state has 25.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.plans.marts import Warehouse
from chargewise.plans.sqltext import with_warehouse

CHARGE = "avg_submitted_charge"
# Differences below this count as none.
TINY = 0.000001

FACTORS = {
    "provider_ccn": "provider_ccn", "state": "state", "county": "concat(state, '|', county)", "rating_tier": "rating_tier",
    "hospital_type": "hospital_type", "ownership": "ownership", "emergency_services": "emergency_services",
    "ruca_code": "ruca_code",
}


def charge_variation_drivers(wh: Warehouse) -> DataFrame:
    """Per trait of a hospital or its place: the share of price variation within procedure groups that goes with it.

    The share is adjusted for the number of the trait's values, so a trait that
    explains nothing has about 0.
    """
    traits = F.create_map(*[part for name, value in FACTORS.items() for part in (F.lit(name), F.expr(value))])
    rows = (wh.fact_hospital.where(F.col(CHARGE) > 0)
            .select("provider_ccn", "drg_code", CHARGE, F.explode(traits).alias("factor", "value")).dropna().distinct()
            .withColumn("log_charge", F.log(F.col(CHARGE).cast("double"))))
    usual = rows.groupBy("factor", "drg_code").agg(F.avg("log_charge").alias("usual"))
    y = F.col("log_charge") - F.col("usual")
    values = rows.join(usual, ["factor", "drg_code"]).groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("total"), (F.var_pop(y) * F.count(F.lit(1))).alias("within"),
        F.max(F.abs(y)).alias("largest"))
    sums = values.groupBy("factor").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("rows"), F.sum("total").alias("total"),
        F.sum("within").alias("within"), F.max("largest").alias("largest"))
    share = 1 - (F.col("within") / (F.col("rows") - F.col("groups"))) / (F.col("total") / (F.col("rows") - 1))
    return sums.select("factor", "groups", "rows",
                       F.when((F.col("rows") > F.col("groups")) & (F.col("largest") > TINY), share).alias("share_explained"))


CHARGE_VARIATION_DRIVERS_SQL = with_warehouse(ctes=f"""
r AS ({" UNION ALL ".join(f'''
    SELECT DISTINCT '{name}' AS factor, provider_ccn, drg_code, {CHARGE} AS charge, {value.replace("concat(state, '|', county)",
                                                                                                  "state || '|' || county")} AS value
    FROM fact_hospital WHERE {CHARGE} > 0''' for name, value in FACTORS.items())}),
d AS (SELECT factor, value, ln(CAST(charge AS DOUBLE)) - avg(ln(CAST(charge AS DOUBLE))) OVER (PARTITION BY factor, drg_code) AS y
      FROM r WHERE provider_ccn IS NOT NULL AND drg_code IS NOT NULL AND value IS NOT NULL),
w AS (SELECT *, y - avg(y) OVER (PARTITION BY factor, value) AS e FROM d)""", select=f"""
SELECT factor, CAST(count(DISTINCT value) AS BIGINT) AS groups, CAST(count(*) AS BIGINT) AS "rows",
       CASE WHEN count(*) > count(DISTINCT value) AND max(abs(y)) > {TINY}
            THEN 1 - (sum(e * e) / (count(*) - count(DISTINCT value))) / (sum(y * y) / (count(*) - 1)) END AS share_explained
FROM w GROUP BY factor
""")


def competition_effect_on_charges(wh: Warehouse) -> DataFrame:
    """How much dearer a hospital without competitors is, for the same procedure in the same state.

    A market is a procedure group in a county, and its concentration the sum of
    its hospitals' squared shares of discharges. Concentrations and log charges
    are taken relative to their means in a cell of procedure group and state.
    The row with a null state is the whole nation.
    """
    rows = (wh.fact_hospital.select("provider_ccn", "drg_code", "state", "county", CHARGE, "total_discharges").dropna()
            .where((F.col(CHARGE) > 0) & (F.col("total_discharges") > 0)).distinct())
    market = ["drg_code", "state", "county"]
    shares = rows.groupBy(*market, "provider_ccn").agg(F.sum("total_discharges").cast("double").alias("own"))
    markets = shares.groupBy(*market).agg(
        (F.sum(F.col("own") * F.col("own")) / (F.sum("own") * F.sum("own"))).alias("x"))
    cells = rows.join(markets, market).groupBy("drg_code", "state").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", F.log(F.col(CHARGE).cast("double"))).alias("xy"),
        F.var_pop("x").alias("xx"),
        F.greatest(F.max("x") - F.avg("x"), F.avg("x") - F.min("x")).alias("largest"))
    sums = cells.rollup("state").agg(F.sum("n").alias("rows"), F.sum(F.col("xy") * F.col("n")).alias("xy"),
                                     F.sum(F.col("xx") * F.col("n")).alias("xx"), F.max("largest").alias("largest"))
    hospitals = (rows.select("state", "provider_ccn").distinct().rollup("state")
                 .agg(F.count_distinct("provider_ccn").alias("hospitals")).withColumnRenamed("state", "_state"))
    return sums.join(hospitals, F.col("state").eqNullSafe(F.col("_state"))).select(
        "state", "hospitals", "rows", F.when(F.col("largest") > TINY, F.exp(F.col("xy") / F.col("xx"))).alias("monopoly_factor"))


COMPETITION_EFFECT_ON_CHARGES_SQL = with_warehouse(ctes=f"""
r AS (SELECT DISTINCT provider_ccn, drg_code, state, county, {CHARGE} AS charge, total_discharges AS n FROM fact_hospital
      WHERE provider_ccn IS NOT NULL AND drg_code IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL
        AND {CHARGE} > 0 AND total_discharges > 0),
h AS (SELECT drg_code, state, county, CAST(sum(n) AS DOUBLE) AS own FROM r GROUP BY drg_code, state, county, provider_ccn),
m AS (SELECT drg_code, state, county, sum(own * own) / (sum(own) * sum(own)) AS c FROM h GROUP BY drg_code, state, county),
d AS (SELECT provider_ccn, state, c - avg(c) OVER cell AS x,
             ln(CAST(charge AS DOUBLE)) - avg(ln(CAST(charge AS DOUBLE))) OVER cell AS y
      FROM r JOIN m USING (drg_code, state, county) WINDOW cell AS (PARTITION BY drg_code, state))""", select=f"""
SELECT state, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals, CAST(count(*) AS BIGINT) AS "rows",
       CASE WHEN max(abs(x)) > {TINY} THEN exp(sum(x * y) / sum(x * x)) END AS monopoly_factor
FROM d GROUP BY ROLLUP (state)
""")


def patient_ratings(raw_survey: DataFrame) -> DataFrame:
    """``provider_ccn`` and ``patient_rating`` of facilities rated in their newest survey run.

    Of differing ratings in that run, the lowest counts.
    """
    rating = F.when(F.col("patient_survey_star_rating").isin(*"12345"), F.col("patient_survey_star_rating")).cast("int")
    runs = raw_survey.where("facility_id IS NOT NULL").groupBy(F.col("facility_id").alias("provider_ccn"), "_run_date").agg(
        F.min(rating).alias("rating"))
    newest = runs.groupBy("provider_ccn").agg(F.max_by("rating", "_run_date").alias("patient_rating"))
    return newest.where("patient_rating IS NOT NULL")


def best_value_hospitals(wh: Warehouse, raw_survey: DataFrame) -> DataFrame:
    """Hospitals that no other in their state beats on price level, quality rating and patient rating together.

    One hospital beats another if it is no worse in all three and better in one.
    The price level compares a hospital's charges with the national mean charges
    of the same procedures. ``beats`` counts the hospitals that it beats.
    """
    rows = (wh.newest_charges.select("provider_ccn", F.col("provider_state").alias("state"), "drg_code", CHARGE,
                                     "total_discharges").dropna()
            .where((F.col(CHARGE) > 0) & (F.col("total_discharges") > 0)).distinct())
    national = rows.groupBy("drg_code").agg(F.avg(F.col(CHARGE).cast("double")).alias("national"))
    level = (F.sum(F.col(CHARGE) * F.col("total_discharges")).cast("double")
             / F.sum(F.col("national") * F.col("total_discharges")))
    prices = rows.join(national, "drg_code").groupBy("provider_ccn", "state").agg(
        F.round(level, 4).cast("decimal(19,4)").alias("price_level"))
    quality = wh.hospital_info.select("provider_ccn", "overall_rating").where("overall_rating IS NOT NULL")
    rated = prices.join(quality, "provider_ccn").join(patient_ratings(raw_survey), "provider_ccn")

    traits = ["price_level", "overall_rating", "patient_rating"]
    cells = rated.groupBy("state", F.col("overall_rating").alias("o"), F.col("patient_rating").alias("p")).agg(
        F.min("price_level").alias("lowest"))
    # A cell of ratings no worse than one's own beats with a lower price; one with better ratings, with an equal price too.
    same_cell = (F.col("o") == F.col("overall_rating")) & (F.col("p") == F.col("patient_rating"))
    beaten = (F.col("lowest") < F.col("price_level")) | (~same_cell & (F.col("lowest") == F.col("price_level")))
    kinds = rated.select("state", *traits).distinct()
    unbeaten = kinds.join(cells, "state").where((F.col("o") >= F.col("overall_rating")) & (F.col("p") >= F.col("patient_rating"))
                                                ).groupBy("state", *traits).agg(F.bool_or(beaten).alias("beaten")).where("NOT beaten")
    others = rated.select("state", *(F.col(name).alias(f"other_{name}") for name in traits))
    no_worse = ("price_level <= other_price_level AND overall_rating >= other_overall_rating "
                "AND patient_rating >= other_patient_rating")
    equal = " AND ".join(f"{name} = other_{name}" for name in traits)
    counts = unbeaten.join(others, "state").groupBy("state", *traits).agg(
        F.count_if(F.expr(f"{no_worse} AND NOT ({equal})")).alias("beats"))
    return rated.join(counts, ["state", *traits]).select("state", "provider_ccn", *traits, "beats")


BEST_VALUE_HOSPITALS_SQL = with_warehouse(ctes=f"""
r AS (SELECT DISTINCT provider_ccn, provider_state AS state, drg_code, {CHARGE} AS charge, total_discharges AS n
      FROM stg_inpatient_charges
      WHERE run_date = (SELECT max(run_date) FROM stg_inpatient_charges) AND provider_ccn IS NOT NULL
        AND provider_state IS NOT NULL AND drg_code IS NOT NULL AND {CHARGE} > 0 AND total_discharges > 0),
m AS (SELECT drg_code, avg(CAST(charge AS DOUBLE)) AS mean FROM r GROUP BY drg_code),
l AS (SELECT provider_ccn, state, CAST(round(CAST(sum(charge * n) AS DOUBLE) / sum(mean * n), 4) AS DECIMAL(19,4)) AS price_level
      FROM r JOIN m USING (drg_code) GROUP BY provider_ccn, state),
s AS (SELECT facility_id AS provider_ccn, min(CASE WHEN patient_survey_star_rating IN ('1', '2', '3', '4', '5')
             THEN CAST(patient_survey_star_rating AS INTEGER) END) AS patient_rating
      FROM raw_patient_survey t
      WHERE _run_date = (SELECT max(_run_date) FROM raw_patient_survey u WHERE u.facility_id = t.facility_id)
      GROUP BY facility_id),
h AS (SELECT l.state, provider_ccn, price_level, overall_rating, patient_rating
      FROM l JOIN stg_hospital_info USING (provider_ccn) JOIN s USING (provider_ccn)
      WHERE overall_rating IS NOT NULL AND patient_rating IS NOT NULL),
b AS (SELECT a.state, a.provider_ccn AS winner, b.provider_ccn AS loser FROM h a JOIN h b ON a.state = b.state
        AND a.price_level <= b.price_level AND a.overall_rating >= b.overall_rating AND a.patient_rating >= b.patient_rating
        AND (a.price_level, a.overall_rating, a.patient_rating) <> (b.price_level, b.overall_rating, b.patient_rating))""",
                                          select="""
SELECT h.*, (SELECT CAST(count(*) AS BIGINT) FROM b WHERE b.state = h.state AND b.winner = h.provider_ccn) AS beats
FROM h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.state = h.state AND b.loser = h.provider_ccn)
""")
