"""Pricing analyses over the charge fact and its dimensions.

Each analysis is a function from the :class:`~chargewise.plans.marts.Warehouse`
to a DataFrame, plus a reference statement in SQL stating the same result.
Means are unweighted unless the name says otherwise, skip nulls and are
rounded once from the exact value (see :mod:`chargewise.functions.exact`).
Top-k results sort on the rounded measure and then on the row's key, so a
rerun returns the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargewise.functions.domain import pct_bucket, ruca_area
from chargewise.functions.exact import mean_rounded, round_div, weighted_mean_rounded
from chargewise.operators.ranking import lower_counts
from chargewise.plans.marts import PublishedWarehouse, Warehouse
from chargewise.plans.sqltext import cents, mean_money, round_div as sql_round_div, with_warehouse

CHARGE = "avg_submitted_charge"


# --- The four published analyses -------------------------------------------------------------

def drg_charge_spread(wh: Warehouse, top: int = 10) -> DataFrame:
    """Procedure groups whose report cells spread widest between cheapest and dearest."""
    spread = wh.report.groupBy("drg_code", "drg_description").agg(
        F.sum("total_discharges").cast("bigint").alias("national_volume"),
        mean_rounded("avg_charge", 0, "decimal(12,0)").alias("national_avg_charge"),
        F.round(F.max("max_charge") - F.min("min_charge"), 0).cast("decimal(14,0)").alias("max_spread_usd"),
    )
    return spread.orderBy(F.desc_nulls_first("max_spread_usd"), "drg_code", "drg_description").limit(top)


DRG_CHARGE_SPREAD_SQL = with_warehouse(f"""
SELECT drg_code, drg_description,
       CAST(sum(total_discharges) AS BIGINT) AS national_volume,
       {mean_money("avg_charge", 0, "DECIMAL(12,0)")} AS national_avg_charge,
       {sql_round_div(cents("max(max_charge) - min(min_charge)"), "100", 0, "DECIMAL(14,0)")} AS max_spread_usd
FROM rpt_charge_variation
GROUP BY drg_code, drg_description
ORDER BY max_spread_usd DESC NULLS FIRST, drg_code NULLS FIRST, drg_description NULLS FIRST
LIMIT 10
""")


def charge_by_rating_tier(wh: Warehouse) -> DataFrame:
    """Mean charge, payment and Medicare share per rating tier, dearest first."""
    tiers = wh.fact_hospital.groupBy("rating_tier").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        mean_rounded(CHARGE, 0, "decimal(12,0)").alias("avg_charge"),
        mean_rounded("avg_medicare_payment", 0, "decimal(12,0)").alias("avg_medicare_payment"),
        mean_rounded("medicare_pct_of_charge", 1, "decimal(19,1)").alias("avg_medicare_pct"),
    )
    return tiers.orderBy(F.desc_nulls_first("avg_charge"), "rating_tier")


CHARGE_BY_RATING_TIER_SQL = with_warehouse(f"""
SELECT rating_tier, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
       {mean_money(CHARGE, 0, "DECIMAL(12,0)")} AS avg_charge,
       {mean_money("avg_medicare_payment", 0, "DECIMAL(12,0)")} AS avg_medicare_payment,
       {mean_money("medicare_pct_of_charge", 1, "DECIMAL(19,1)")} AS avg_medicare_pct
FROM fact_hospital
GROUP BY rating_tier
ORDER BY avg_charge DESC NULLS FIRST, rating_tier NULLS FIRST
""")


def most_expensive_states(wh: Warehouse, top: int = 15) -> DataFrame:
    """States with the highest mean of report-cell charges.

    Hospitals are counted from the fact joined to the hospital dimension, not
    summed over report cells, which would count a hospital once per procedure.
    """
    cells = wh.report.groupBy("state").agg(
        mean_rounded("avg_charge", 0, "decimal(12,0)").alias("avg_charge"),
        mean_rounded("avg_medicare_pct", 1, "decimal(19,1)").alias("avg_medicare_pct"),
    )
    counts = wh.fact_hospital.groupBy("state").agg(F.count_distinct("provider_ccn").alias("hospitals"))
    joined = cells.join(counts, cells["state"].eqNullSafe(counts["state"]), "left")
    out = joined.select(cells["state"], F.coalesce(counts["hospitals"], F.lit(0)).alias("hospitals"),
                        "avg_charge", "avg_medicare_pct")
    return out.orderBy(F.desc_nulls_first("avg_charge"), F.asc_nulls_first("state")).limit(top)


MOST_EXPENSIVE_STATES_SQL = with_warehouse(f"""
SELECT c.state, CAST(coalesce(h.hospitals, 0) AS BIGINT) AS hospitals, c.avg_charge, c.avg_medicare_pct
FROM (SELECT state, {mean_money("avg_charge", 0, "DECIMAL(12,0)")} AS avg_charge,
             {mean_money("avg_medicare_pct", 1, "DECIMAL(19,1)")} AS avg_medicare_pct
      FROM rpt_charge_variation GROUP BY state) c
LEFT JOIN (SELECT state, count(DISTINCT provider_ccn) AS hospitals FROM fact_hospital GROUP BY state) h
  ON c.state IS NOT DISTINCT FROM h.state
ORDER BY c.avg_charge DESC NULLS FIRST, c.state NULLS FIRST
LIMIT 15
""")


def outlier_hospitals(wh: Warehouse, factor: int = 3, top: int = 20) -> DataFrame:
    """Hospital and procedure rows charging more than ``factor`` times their state's mean.

    The state mean of a procedure group includes the row itself and is kept
    exact: the filter compares ``charge * n > factor * sum`` on decimals. The
    group statistics are an aggregate joined back, not a window, so a hot
    procedure group or state is never gathered into a single task.
    """
    rows = wh.fact_hospital.where(F.col("state").isNotNull() & F.col("drg_code").isNotNull())
    stats = rows.groupBy("drg_code", "state").agg(F.sum(CHARGE).alias("_sum"), F.count(CHARGE).alias("_n"))
    candidates = (rows.join(stats, ["drg_code", "state"])
                  .where(F.col(CHARGE) * F.col("_n") > F.col("_sum") * factor))
    with_drg = candidates.join(wh.dim_drg.select("drg_code", "drg_description"), "drg_code")
    scored = with_drg.select(
        "hospital_name", "city", "state", "overall_rating", "drg_code", "drg_description", CHARGE,
        round_div("_sum", "_n", 0, "decimal(12,0)").alias("state_avg"),
        round_div(F.col(CHARGE) * F.col("_n"), "_sum", 2, "decimal(12,2)").alias("ratio_to_state_avg"),
        "provider_ccn",
    )
    top_rows = scored.orderBy(F.desc_nulls_first("ratio_to_state_avg"), "provider_ccn", "drg_code",
                              "hospital_name", "city", "drg_description").limit(top)
    return top_rows.drop("provider_ccn")


OUTLIER_HOSPITALS_SQL = with_warehouse(ctes=f"""
stats AS (
    SELECT drg_code, state, sum({cents(CHARGE)}) AS s, count({CHARGE}) AS n
    FROM fact_hospital WHERE state IS NOT NULL AND drg_code IS NOT NULL GROUP BY drg_code, state
)""", select=f"""
SELECT f.hospital_name, f.city, f.state, f.overall_rating, f.drg_code, d.drg_description, f.{CHARGE},
       {sql_round_div("s.s", "100 * s.n", 0, "DECIMAL(12,0)")} AS state_avg,
       {sql_round_div(cents("f." + CHARGE) + " * s.n", "s.s", 2, "DECIMAL(12,2)")} AS ratio_to_state_avg
FROM fact_hospital f
JOIN stats s ON f.drg_code = s.drg_code AND f.state = s.state
JOIN dim_drg d ON f.drg_code = d.drg_code
WHERE {cents("f." + CHARGE)} * s.n > 3 * s.s
ORDER BY ratio_to_state_avg DESC NULLS FIRST, f.provider_ccn NULLS FIRST, f.drg_code NULLS FIRST,
         f.hospital_name NULLS FIRST, f.city NULLS FIRST, d.drg_description NULLS FIRST
LIMIT 20
""")


# --- Charge reports over the fact and the hospital dimension ----------------------------------

def pricing_findings(wh: Warehouse | PublishedWarehouse) -> DataFrame:
    """The answers of the four analyses above as one list: question, subject, detail and value."""
    answers = [
        (drg_charge_spread, "drg_code", "drg_description", "max_spread_usd"),
        (charge_by_rating_tier, "rating_tier", None, "avg_charge"),
        (most_expensive_states, "state", None, "avg_charge"),
        (outlier_hospitals, "hospital_name", "drg_code", "ratio_to_state_avg"),
    ]
    found = [analysis(wh).select(F.lit(analysis.__name__).alias("question"), F.col(subject).alias("subject"),
                                 (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"),
                                 F.col(value).cast("decimal(16,2)").alias("value"))
             for analysis, subject, detail, value in answers]
    return reduce(DataFrame.unionByName, found)


def within_city_price_spread(wh: Warehouse) -> DataFrame:
    """Dearest over cheapest hospital charge per city and procedure group."""
    rows = (wh.fact_hospital
            .withColumn("city", F.upper(F.trim("city")))
            .where(F.col("city").isNotNull() & F.col("state").isNotNull() & F.col(CHARGE).isNotNull()))
    groups = rows.groupBy("state", "city", "drg_code").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        F.min(CHARGE).cast("decimal(12,2)").alias("min_charge"),
        F.max(CHARGE).cast("decimal(12,2)").alias("max_charge"),
    )
    return (groups.where(F.col("hospitals") >= 2)
            .withColumn("spread_ratio", round_div("max_charge", "min_charge", 2, "decimal(16,2)")))


WITHIN_CITY_PRICE_SPREAD_SQL = with_warehouse(f"""
SELECT state, city, drg_code, hospitals, min_charge, max_charge,
       {sql_round_div(cents("max_charge"), cents("min_charge"), 2, "DECIMAL(16,2)")} AS spread_ratio
FROM (SELECT state, upper(trim(city)) AS city, drg_code,
             CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
             CAST(min({CHARGE}) AS DECIMAL(12,2)) AS min_charge, CAST(max({CHARGE}) AS DECIMAL(12,2)) AS max_charge
      FROM fact_hospital
      WHERE city IS NOT NULL AND state IS NOT NULL AND {CHARGE} IS NOT NULL
      GROUP BY state, upper(trim(city)), drg_code)
WHERE hospitals >= 2
""")


def cheapest_hospitals_per_drg_state(wh: Warehouse, ranks: int = 3) -> DataFrame:
    """The lowest-charging hospitals per procedure group and state, ties included.

    ``rank() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most a few rows per group.
    """
    cand = (wh.fact_hospital.select("drg_code", "state", "provider_ccn", CHARGE)
            .dropna().distinct())
    w = Window.partitionBy("drg_code", "state").orderBy(CHARGE)
    ranked = cand.withColumn("charge_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("charge_rank") <= ranks)


CHEAPEST_HOSPITALS_PER_DRG_STATE_SQL = with_warehouse(f"""
SELECT drg_code, state, provider_ccn, {CHARGE}, charge_rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY drg_code, state ORDER BY {CHARGE}) AS INTEGER) AS charge_rank
    FROM (SELECT DISTINCT drg_code, state, provider_ccn, {CHARGE} FROM fact_hospital
          WHERE drg_code IS NOT NULL AND state IS NOT NULL AND provider_ccn IS NOT NULL
            AND {CHARGE} IS NOT NULL))
WHERE charge_rank <= 3
""")


def hospital_charge_profile(wh: Warehouse) -> DataFrame:
    """Breadth, volume, revenue, Medicare share and weighted charge per hospital."""
    return wh.fact.groupBy("provider_ccn").agg(
        F.count_distinct("drg_code").alias("drgs"),
        F.sum("total_discharges").cast("bigint").alias("total_discharges"),
        F.sum("est_total_revenue").cast("decimal(38,2)").alias("est_total_revenue"),
        mean_rounded("medicare_pct_of_charge", 2, "decimal(19,2)").alias("avg_medicare_pct"),
        weighted_mean_rounded(CHARGE, "total_discharges", 2, "decimal(12,2)").alias("weighted_charge"),
    )


def _sql_weighted(value: str, weight: str, sql_type: str) -> str:
    both = f"{value} IS NOT NULL AND {weight} IS NOT NULL"
    return sql_round_div(f"sum(CASE WHEN {both} THEN {cents(value)} * {weight} END)",
                         f"100 * sum(CASE WHEN {both} THEN {weight} END)", 2, sql_type)


HOSPITAL_CHARGE_PROFILE_SQL = with_warehouse(f"""
SELECT provider_ccn, CAST(count(DISTINCT drg_code) AS BIGINT) AS drgs,
       CAST(sum(total_discharges) AS BIGINT) AS total_discharges,
       CAST(sum(est_total_revenue) AS DECIMAL(38,2)) AS est_total_revenue,
       {mean_money("medicare_pct_of_charge", 2, "DECIMAL(19,2)")} AS avg_medicare_pct,
       {_sql_weighted(CHARGE, "total_discharges", "DECIMAL(12,2)")} AS weighted_charge
FROM fact_procedure_charges GROUP BY provider_ccn
""")


def top_hospitals_by_estimated_revenue(wh: Warehouse, top: int = 20) -> DataFrame:
    """Hospitals with the largest estimated inpatient revenue in the newest run."""
    revenue = (wh.fact.where(F.col("provider_ccn").isNotNull())
               .groupBy("provider_ccn").agg(F.sum("est_total_revenue").cast("decimal(38,2)").alias("est_revenue"))
               .where(F.col("est_revenue").isNotNull()))
    best = revenue.orderBy(F.desc("est_revenue"), "provider_ccn").limit(top)
    names = wh.dim_hospital.groupBy("provider_ccn").agg(F.min("hospital_name").alias("hospital_name"),
                                                        F.min("state").alias("state"))
    return (best.join(names, "provider_ccn", "left")
            .select("provider_ccn", "hospital_name", "state", "est_revenue"))


TOP_HOSPITALS_BY_ESTIMATED_REVENUE_SQL = with_warehouse("""
SELECT r.provider_ccn, n.hospital_name, n.state, r.est_revenue
FROM (SELECT provider_ccn, CAST(sum(est_total_revenue) AS DECIMAL(38,2)) AS est_revenue
      FROM fact_procedure_charges WHERE provider_ccn IS NOT NULL GROUP BY provider_ccn
      HAVING sum(est_total_revenue) IS NOT NULL
      ORDER BY est_revenue DESC, provider_ccn LIMIT 20) r
LEFT JOIN (SELECT provider_ccn, min(hospital_name) AS hospital_name, min(state) AS state
           FROM dim_hospital GROUP BY provider_ccn) n ON r.provider_ccn = n.provider_ccn
""")


def charge_to_payment_gap_by_state(wh: Warehouse) -> DataFrame:
    """Billed charges above Medicare payments per state, in total and per stay."""
    gap = F.col("charge_to_payment_gap")
    return wh.fact_hospital.groupBy("state").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        F.sum(gap * F.col("total_discharges")).cast("decimal(38,2)").alias("total_gap"),
        mean_rounded(gap, 2, "decimal(14,2)").alias("avg_gap"),
    )


CHARGE_TO_PAYMENT_GAP_BY_STATE_SQL = with_warehouse(f"""
SELECT state, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
       CAST(sum(charge_to_payment_gap * total_discharges) AS DECIMAL(38,2)) AS total_gap,
       {mean_money("charge_to_payment_gap", 2, "DECIMAL(14,2)")} AS avg_gap
FROM fact_hospital GROUP BY state
""")


def discharge_weighted_drg_charges(wh: Warehouse) -> DataFrame:
    """Discharge-weighted national charge per procedure group beside the plain mean."""
    return wh.fact.groupBy("drg_code").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        F.sum("total_discharges").cast("bigint").alias("total_discharges"),
        mean_rounded(CHARGE, 2, "decimal(12,2)").alias("unweighted_charge"),
        weighted_mean_rounded(CHARGE, "total_discharges", 2, "decimal(12,2)").alias("weighted_charge"),
    )


DISCHARGE_WEIGHTED_DRG_CHARGES_SQL = with_warehouse(f"""
SELECT drg_code, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
       CAST(sum(total_discharges) AS BIGINT) AS total_discharges,
       {mean_money(CHARGE, 2, "DECIMAL(12,2)")} AS unweighted_charge,
       {_sql_weighted(CHARGE, "total_discharges", "DECIMAL(12,2)")} AS weighted_charge
FROM fact_procedure_charges GROUP BY drg_code
""")


def rural_urban_charge_comparison(wh: Warehouse) -> DataFrame:
    """Charges per procedure group across metropolitan to rural hospitals."""
    rows = wh.fact_hospital.withColumn("area", ruca_area("ruca_code"))
    return rows.groupBy("drg_code", "area").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        mean_rounded(CHARGE, 2, "decimal(12,2)").alias("avg_charge"),
        mean_rounded("medicare_pct_of_charge", 2, "decimal(19,2)").alias("avg_medicare_pct"),
    )


_SQL_AREA = """CASE WHEN regexp_full_match(split_part(ruca_code, '.', 1), '[0-9]+') THEN
    CASE WHEN CAST(split_part(ruca_code, '.', 1) AS HUGEINT) BETWEEN 1 AND 3 THEN 'metro'
         WHEN CAST(split_part(ruca_code, '.', 1) AS HUGEINT) BETWEEN 4 AND 6 THEN 'micro'
         WHEN CAST(split_part(ruca_code, '.', 1) AS HUGEINT) BETWEEN 7 AND 9 THEN 'small_town'
         WHEN CAST(split_part(ruca_code, '.', 1) AS HUGEINT) = 10 THEN 'rural'
         ELSE 'unknown' END
    ELSE 'unknown' END"""

RURAL_URBAN_CHARGE_COMPARISON_SQL = with_warehouse(f"""
SELECT drg_code, area, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
       {mean_money(CHARGE, 2, "DECIMAL(12,2)")} AS avg_charge,
       {mean_money("medicare_pct_of_charge", 2, "DECIMAL(19,2)")} AS avg_medicare_pct
FROM (SELECT *, {_SQL_AREA} AS area FROM fact_hospital)
GROUP BY drg_code, area
""")


def charge_by_ownership_and_type(wh: Warehouse) -> DataFrame:
    """Mean charge and Medicare share per hospital type and ownership."""
    return wh.fact_hospital.groupBy("hospital_type", "ownership").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        F.count(F.lit(1)).alias("rows"),
        mean_rounded(CHARGE, 2, "decimal(12,2)").alias("avg_charge"),
        mean_rounded("medicare_pct_of_charge", 2, "decimal(19,2)").alias("avg_medicare_pct"),
    )


CHARGE_BY_OWNERSHIP_AND_TYPE_SQL = with_warehouse(f"""
SELECT hospital_type, ownership, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
       CAST(count(*) AS BIGINT) AS "rows",
       {mean_money(CHARGE, 2, "DECIMAL(12,2)")} AS avg_charge,
       {mean_money("medicare_pct_of_charge", 2, "DECIMAL(19,2)")} AS avg_medicare_pct
FROM fact_hospital GROUP BY hospital_type, ownership
""")


def emergency_services_charge_comparison(wh: Warehouse) -> DataFrame:
    """Mean charge per procedure group at hospitals with and without emergency services."""
    return wh.fact_hospital.groupBy("drg_code", "emergency_services").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        mean_rounded(CHARGE, 2, "decimal(12,2)").alias("avg_charge"),
    )


EMERGENCY_SERVICES_CHARGE_COMPARISON_SQL = with_warehouse(f"""
SELECT drg_code, emergency_services, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
       {mean_money(CHARGE, 2, "DECIMAL(12,2)")} AS avg_charge
FROM fact_hospital GROUP BY drg_code, emergency_services
""")


def service_line_summary(wh: Warehouse) -> DataFrame:
    """Volume and charge per service line (description prefix) and state."""
    rows = wh.fact.join(wh.dim_drg, "drg_code").join(wh.dim_hospital.select("provider_ccn", "state"),
                                                     "provider_ccn")
    return rows.groupBy("drg_prefix", "state").agg(
        F.count_distinct("drg_code").alias("drgs"),
        F.count_distinct("provider_ccn").alias("hospitals"),
        F.sum("total_discharges").cast("bigint").alias("total_discharges"),
        mean_rounded(CHARGE, 2, "decimal(12,2)").alias("avg_charge"),
    )


SERVICE_LINE_SUMMARY_SQL = with_warehouse(f"""
SELECT d.drg_prefix, h.state, CAST(count(DISTINCT f.drg_code) AS BIGINT) AS drgs,
       CAST(count(DISTINCT f.provider_ccn) AS BIGINT) AS hospitals,
       CAST(sum(f.total_discharges) AS BIGINT) AS total_discharges,
       {mean_money("f." + CHARGE, 2, "DECIMAL(12,2)")} AS avg_charge
FROM fact_procedure_charges f JOIN dim_drg d ON f.drg_code = d.drg_code
JOIN dim_hospital h ON f.provider_ccn = h.provider_ccn
GROUP BY d.drg_prefix, h.state
""")


def rating_tier_charge_by_drg(wh: Warehouse) -> DataFrame:
    """Mean charge per rating tier side by side, and high-rated over low-rated."""
    def tier_charge(tier: str):
        return F.when(F.col("rating_tier") == tier, F.col(CHARGE))

    sums = wh.fact_hospital.groupBy("drg_code").agg(
        *[F.sum(tier_charge(t)).alias(f"_s_{i}") for i, t in enumerate(["High", "Average", "Low", "Not Rated"])],
        *[F.count(tier_charge(t)).alias(f"_n_{i}") for i, t in enumerate(["High", "Average", "Low", "Not Rated"])],
    )
    names = ["high_charge", "average_charge", "low_charge", "not_rated_charge"]
    means = [round_div(f"_s_{i}", f"_n_{i}", 2, "decimal(12,2)").alias(n) for i, n in enumerate(names)]
    # high / low = (s_high / n_high) / (s_low / n_low), exactly.
    high_to_low = F.when((F.col("_n_0") > 0) & (F.col("_n_2") > 0),
                         round_div(F.col("_s_0") * F.col("_n_2"), F.col("_n_0") * F.col("_s_2"), 3,
                                   "decimal(12,3)"))
    return sums.select("drg_code", *means, high_to_low.alias("high_to_low"))


def _sql_tier_mean(tier: str) -> str:
    v = f"CASE WHEN rating_tier = '{tier}' THEN {CHARGE} END"
    return mean_money(v, 2, "DECIMAL(12,2)")


def _sql_tier_sum(tier: str) -> str:
    return f"sum(CASE WHEN rating_tier = '{tier}' THEN {cents(CHARGE)} END)"


def _sql_tier_count(tier: str) -> str:
    return f"count(CASE WHEN rating_tier = '{tier}' THEN {CHARGE} END)"


RATING_TIER_CHARGE_BY_DRG_SQL = with_warehouse(f"""
SELECT drg_code,
       {_sql_tier_mean("High")} AS high_charge,
       {_sql_tier_mean("Average")} AS average_charge,
       {_sql_tier_mean("Low")} AS low_charge,
       {_sql_tier_mean("Not Rated")} AS not_rated_charge,
       CASE WHEN {_sql_tier_count("High")} > 0 AND {_sql_tier_count("Low")} > 0 THEN
            {sql_round_div(_sql_tier_sum("High") + " * " + _sql_tier_count("Low"),
                           _sql_tier_count("High") + " * " + _sql_tier_sum("Low"), 3, "DECIMAL(12,3)")} END AS high_to_low
FROM fact_hospital GROUP BY drg_code
""")


def state_drg_price_index(wh: Warehouse) -> DataFrame:
    """Case-mix adjusted state price level against national procedure-group means."""
    national = wh.fact.groupBy("drg_code").agg(F.sum(CHARGE).alias("_s"), F.count(CHARGE).alias("_n"))
    rows = (wh.fact_hospital
            .where(F.col("state").isNotNull() & F.col(CHARGE).isNotNull() & F.col("drg_code").isNotNull())
            .join(national, "drg_code")
            .where(F.col("_s") > 0))
    relative = F.col(CHARGE).cast("double") * F.col("_n") / F.col("_s").cast("double")
    return rows.groupBy("state").agg(F.count(F.lit(1)).alias("rows"), F.avg(relative).alias("price_index"))


STATE_DRG_PRICE_INDEX_SQL = with_warehouse(f"""
SELECT h.state, CAST(count(*) AS BIGINT) AS "rows",
       avg(CAST(h.{CHARGE} AS DOUBLE) * n.n / CAST(n.s AS DOUBLE)) AS price_index
FROM fact_hospital h
JOIN (SELECT drg_code, sum({CHARGE}) AS s, count({CHARGE}) AS n FROM fact_procedure_charges GROUP BY drg_code) n
  ON h.drg_code = n.drg_code
WHERE h.state IS NOT NULL AND h.{CHARGE} IS NOT NULL AND n.s > 0
GROUP BY h.state
""")


def hospital_charge_percentile_in_state(wh: Warehouse) -> DataFrame:
    """Each hospital charge's percent rank among the same procedure group and state."""
    rows = wh.fact_hospital.where(F.col("state").isNotNull() & F.col(CHARGE).isNotNull()) \
        .select("provider_ccn", "drg_code", "state", CHARGE)
    ranked = lower_counts(rows, ["drg_code", "state"], CHARGE)
    pct = F.when(F.col("_group_rows") <= 1, F.lit(0.0)).otherwise(
        F.col("_lower").cast("double") / (F.col("_group_rows") - 1).cast("double"))
    return ranked.select("provider_ccn", "drg_code", "state", CHARGE, pct.alias("percent_rank"))


HOSPITAL_CHARGE_PERCENTILE_IN_STATE_SQL = with_warehouse(f"""
SELECT provider_ccn, drg_code, state, {CHARGE},
       CAST(percent_rank() OVER (PARTITION BY drg_code, state ORDER BY {CHARGE}) AS DOUBLE) AS percent_rank
FROM fact_hospital WHERE state IS NOT NULL AND {CHARGE} IS NOT NULL
""")


def drg_volume_leaders(wh: Warehouse, top: int = 25) -> DataFrame:
    """Procedure groups with the most discharges and their share of all discharges."""
    rows = wh.fact.where(F.col("drg_code").isNotNull())
    grand_total = rows.select(F.sum("total_discharges")).scalar()
    per_code = rows.groupBy("drg_code").agg(
        F.sum("total_discharges").cast("bigint").alias("total_discharges"),
        F.count_distinct("provider_ccn").alias("hospitals"))
    leaders = per_code.orderBy(F.desc_nulls_last("total_discharges"), "drg_code").limit(top)
    return leaders.withColumn("share", F.col("total_discharges").cast("double") / grand_total.cast("double"))


DRG_VOLUME_LEADERS_SQL = with_warehouse("""
SELECT drg_code, total_discharges, hospitals,
       CAST(total_discharges AS DOUBLE) / (SELECT CAST(sum(total_discharges) AS DOUBLE)
                                           FROM fact_procedure_charges WHERE drg_code IS NOT NULL) AS share
FROM (SELECT drg_code, CAST(sum(total_discharges) AS BIGINT) AS total_discharges,
             CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals
      FROM fact_procedure_charges WHERE drg_code IS NOT NULL GROUP BY drg_code)
ORDER BY total_discharges DESC NULLS LAST, drg_code
LIMIT 25
""")


def drg_coverage_by_state(wh: Warehouse) -> DataFrame:
    """Share of a state's hospitals that treat each procedure group."""
    rows = wh.fact_hospital.where(F.col("state").isNotNull() & F.col("drg_code").isNotNull())
    per_state = rows.groupBy("state").agg(F.count_distinct("provider_ccn").alias("state_hospitals"))
    per_pair = rows.groupBy("drg_code", "state").agg(F.count_distinct("provider_ccn").alias("hospitals"))
    out = per_pair.join(per_state, "state")
    return out.select("drg_code", "state", "hospitals", "state_hospitals",
                      round_div(F.col("hospitals") * 100, "state_hospitals", 2, "decimal(5,2)").alias("coverage_pct"))


DRG_COVERAGE_BY_STATE_SQL = with_warehouse(
    ctes="rows_ AS (SELECT * FROM fact_hospital WHERE state IS NOT NULL AND drg_code IS NOT NULL)", select=f"""
SELECT p.drg_code, p.state, p.hospitals, s.state_hospitals,
       {sql_round_div("p.hospitals * 100", "s.state_hospitals", 2, "DECIMAL(5,2)")} AS coverage_pct
FROM (SELECT drg_code, state, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals
      FROM rows_ GROUP BY drg_code, state) p
JOIN (SELECT state, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS state_hospitals FROM rows_ GROUP BY state) s
  ON p.state = s.state
""")


def county_charge_summary(wh: Warehouse) -> DataFrame:
    """Hospitals, volume and mean charge per county named by the quality source."""
    rows = wh.fact_hospital.where(F.col("state").isNotNull() & F.col("county").isNotNull())
    return rows.groupBy("state", "county").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        F.sum("total_discharges").cast("bigint").alias("total_discharges"),
        mean_rounded(CHARGE, 2, "decimal(12,2)").alias("avg_charge"),
    )


COUNTY_CHARGE_SUMMARY_SQL = with_warehouse(f"""
SELECT state, county, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
       CAST(sum(total_discharges) AS BIGINT) AS total_discharges,
       {mean_money(CHARGE, 2, "DECIMAL(12,2)")} AS avg_charge
FROM fact_hospital WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY state, county
""")


def medicare_pct_distribution(wh: Warehouse) -> DataFrame:
    """Histogram of Medicare payment as a share of charges, per rating tier."""
    rows = wh.fact_hospital.withColumn("bucket", pct_bucket("medicare_pct_of_charge"))
    return rows.groupBy("rating_tier", "bucket").agg(F.count(F.lit(1)).alias("rows"))


MEDICARE_PCT_DISTRIBUTION_SQL = with_warehouse("""
SELECT rating_tier, bucket, CAST(count(*) AS BIGINT) AS "rows" FROM (
    SELECT rating_tier,
           CASE WHEN medicare_pct_of_charge IS NULL THEN 'unknown'
                WHEN medicare_pct_of_charge < 0 THEN 'negative'
                WHEN medicare_pct_of_charge >= 100 THEN '100+'
                ELSE lpad(CAST(CAST(floor(medicare_pct_of_charge / 10) * 10 AS INTEGER) AS VARCHAR), 2, '0')
                     || '-' || CAST(CAST(floor(medicare_pct_of_charge / 10) * 10 + 10 AS INTEGER) AS VARCHAR)
           END AS bucket
    FROM fact_hospital)
GROUP BY rating_tier, bucket
""")


def drg_charge_quartiles(wh: Warehouse) -> DataFrame:
    """Exact nearest-rank quartiles of hospital charges per procedure group.

    The p-quantile is the smallest value with at least ``p * n`` values at or
    below it. Cumulative counts come from the skew-safe ranking operator, so
    a procedure group holding a third of all rows is still spread over many
    tasks.
    """
    rows = wh.fact.where(F.col("drg_code").isNotNull() & F.col(CHARGE).isNotNull()).select("drg_code", CHARGE)
    cum = lower_counts(rows, ["drg_code"], CHARGE, distinct_values=True)
    at_or_below = F.col("_lower") + F.col("_value_rows")
    n = F.col("_group_rows")

    def quantile(num: int, den: int):
        return F.min(F.when(at_or_below * den >= n * num, F.col(CHARGE)))

    return cum.groupBy("drg_code").agg(
        F.first("_group_rows").alias("n"),
        F.min(CHARGE).cast("decimal(12,2)").alias("min_charge"),
        quantile(1, 4).cast("decimal(12,2)").alias("q1"),
        quantile(1, 2).cast("decimal(12,2)").alias("median"),
        quantile(3, 4).cast("decimal(12,2)").alias("q3"),
        F.max(CHARGE).cast("decimal(12,2)").alias("max_charge"),
    )


DRG_CHARGE_QUARTILES_SQL = with_warehouse(ctes=f"""
v AS (SELECT drg_code, {CHARGE} AS x FROM fact_procedure_charges
        WHERE drg_code IS NOT NULL AND {CHARGE} IS NOT NULL),
c AS (SELECT drg_code, x, count(*) OVER (PARTITION BY drg_code ORDER BY x
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
             count(*) OVER (PARTITION BY drg_code) AS n FROM v)""", select="""
SELECT drg_code, CAST(max(n) AS BIGINT) AS n, CAST(min(x) AS DECIMAL(12,2)) AS min_charge,
       CAST(min(CASE WHEN le * 4 >= n THEN x END) AS DECIMAL(12,2)) AS q1,
       CAST(min(CASE WHEN le * 2 >= n THEN x END) AS DECIMAL(12,2)) AS median,
       CAST(min(CASE WHEN le * 4 >= n * 3 THEN x END) AS DECIMAL(12,2)) AS q3,
       CAST(max(x) AS DECIMAL(12,2)) AS max_charge
FROM c GROUP BY drg_code
""")


# --- Approximate forms for very large tables ---------------------------------------------------

def approx_hospitals_per_drg_state(wh: Warehouse, lg_buckets: int = 14) -> DataFrame:
    """Distinct hospitals per procedure group and state from HyperLogLog sketches, in one pass.

    A sketch of few values keeps them as they are, so small groups are exact.
    """
    hospitals = F.hll_sketch_estimate(F.hll_sketch_agg("provider_ccn", lg_buckets)).cast("double")
    return wh.fact_hospital.groupBy("drg_code", "state").agg(hospitals.alias("hospitals"))


def approx_median_charge_per_drg(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median charge per procedure group; rank error at most n / accuracy."""
    rows = wh.fact.where(F.col("drg_code").isNotNull() & F.col(CHARGE).isNotNull())
    return rows.groupBy("drg_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(CHARGE, 0.5, accuracy).cast("decimal(12,2)").alias("median_charge"))


def drg_state_price_dispersion(wh: Warehouse) -> DataFrame:
    """How much charges for the same procedure group vary between a state's hospitals.

    For each procedure group and state with at least two hospitals: the mean
    charge (exact, rounded once), the sample standard deviation of the
    charges and their coefficient of variation (standard deviation over
    mean). A high coefficient marks where shopping around within a state pays.
    """
    rows = wh.fact_hospital.where(F.col("state").isNotNull() & F.col("drg_code").isNotNull()
                                  & F.col(CHARGE).isNotNull())
    charge = F.col(CHARGE).cast("double")
    groups = rows.groupBy("drg_code", "state").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        F.count(F.lit(1)).alias("rows"),
        mean_rounded(CHARGE, 2, "decimal(12,2)").alias("avg_charge"),
        F.stddev_samp(charge).alias("stddev_charge"),
        F.avg(charge).alias("_mean"),
    )
    return (groups.where(F.col("hospitals") >= 2)
            .withColumn("coefficient_of_variation",
                        F.when(F.col("_mean") != 0, F.col("stddev_charge") / F.col("_mean")))
            .drop("_mean"))


DRG_STATE_PRICE_DISPERSION_SQL = with_warehouse(f"""
SELECT drg_code, state, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals, CAST(count(*) AS BIGINT) AS "rows",
       {mean_money(CHARGE, 2, "DECIMAL(12,2)")} AS avg_charge,
       stddev_samp(CAST({CHARGE} AS DOUBLE)) AS stddev_charge,
       CASE WHEN avg(CAST({CHARGE} AS DOUBLE)) <> 0
            THEN stddev_samp(CAST({CHARGE} AS DOUBLE)) / avg(CAST({CHARGE} AS DOUBLE)) END AS coefficient_of_variation
FROM fact_hospital
WHERE state IS NOT NULL AND drg_code IS NOT NULL AND {CHARGE} IS NOT NULL
GROUP BY drg_code, state
HAVING count(DISTINCT provider_ccn) >= 2
""")
