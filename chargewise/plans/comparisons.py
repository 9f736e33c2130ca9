"""Price comparisons over the charge fact: drill-down totals, the effect of
ratings, savings from shopping around, and price inflation per state.

Each function comes with a reference statement in SQL that states the same
result. All of them aggregate before they shuffle, so a state or procedure
group that holds a large share of all rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargewise.functions.exact import round_div
from chargewise.operators.ranking import lower_counts
from chargewise.operators.snapshots import run_list, run_position
from chargewise.plans.marts import Warehouse
from chargewise.plans.sqltext import cents, mean_money, round_div as sql_round_div, with_warehouse
from chargewise.plans.staging import stg_inpatient_charges

CHARGE = "avg_submitted_charge"
LEVELS = {"by_drg": "drg_code", "by_state": "state", "by_tier": "rating_tier"}


def charge_variation_totals(wh: Warehouse) -> DataFrame:
    """Charge figures for every combination of procedure group, state and rating tier.

    The flags ``by_drg``, ``by_state`` and ``by_tier`` tell a level that leaves
    a column out from a group whose value is null. Rows are first summed per
    hospital and cell, so only those sums are repeated for the eight levels.
    """
    share = "medicare_pct_of_charge"
    per_hospital = wh.fact_hospital.groupBy(*LEVELS.values(), "provider_ccn").agg(
        F.sum("total_discharges").alias("discharges"),
        F.sum(CHARGE).alias("charge_sum"), F.count(CHARGE).alias("charges"),
        F.min(CHARGE).alias("low"), F.max(CHARGE).alias("high"),
        F.sum(share).alias("share_sum"), F.count(share).alias("shares"))
    totals = per_hospital.cube(*LEVELS.values()).agg(
        *[(F.grouping(column) == 0).alias(flag) for flag, column in LEVELS.items()],
        F.count_distinct("provider_ccn").alias("hospitals"),
        F.sum("discharges").cast("bigint").alias("total_discharges"),
        F.sum("charge_sum").alias("charge_sum"), F.sum("charges").alias("charges"),
        F.min("low").cast("decimal(12,2)").alias("min_charge"),
        F.max("high").cast("decimal(12,2)").alias("max_charge"),
        F.sum("share_sum").alias("share_sum"), F.sum("shares").alias("shares"))
    return totals.select(
        *LEVELS, *LEVELS.values(), "hospitals", "total_discharges",
        round_div("charge_sum", "charges", 2, "decimal(12,2)").alias("avg_charge"), "min_charge", "max_charge",
        round_div("share_sum", "shares", 2, "decimal(19,2)").alias("avg_medicare_pct"))


CHARGE_VARIATION_TOTALS_SQL = with_warehouse(f"""
SELECT grouping(drg_code) = 0 AS by_drg, grouping(state) = 0 AS by_state, grouping(rating_tier) = 0 AS by_tier,
       drg_code, state, rating_tier, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
       CAST(sum(total_discharges) AS BIGINT) AS total_discharges,
       {mean_money(CHARGE, 2, "DECIMAL(12,2)")} AS avg_charge,
       CAST(min({CHARGE}) AS DECIMAL(12,2)) AS min_charge, CAST(max({CHARGE}) AS DECIMAL(12,2)) AS max_charge,
       {mean_money("medicare_pct_of_charge", 2, "DECIMAL(19,2)")} AS avg_medicare_pct
FROM fact_hospital GROUP BY CUBE (drg_code, state, rating_tier)
""")


def rating_effect_on_charges(wh: Warehouse) -> DataFrame:
    """How much dearer one more star is, for the same procedure in the same state.

    Ratings and log charges are taken relative to their means in a cell of
    procedure group and state. The slope needs only each cell's covariance
    and exact sums of ratings, so cells are aggregated and never joined back.
    The row with a null state is the whole nation.
    """
    rows = (wh.fact_hospital.select("provider_ccn", "drg_code", "state", "overall_rating", CHARGE)
            .dropna().where(F.col(CHARGE) > 0).distinct())
    rating = F.col("overall_rating").cast("bigint")
    cells = rows.groupBy("drg_code", "state").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating).alias("r"), F.sum(rating * rating).alias("rr"),
        F.covar_pop("overall_rating", F.log(F.col(CHARGE).cast("double"))).alias("cov"))
    spread = F.col("n") * F.col("rr") - F.col("r") * F.col("r")
    slopes = cells.rollup("state").agg(
        F.sum("n").alias("rows"), F.sum(F.col("cov") * F.col("n")).alias("xy"), F.sum(spread / F.col("n")).alias("xx"))
    hospitals = (rows.select("state", "provider_ccn").distinct().rollup("state")
                 .agg(F.count_distinct("provider_ccn").alias("hospitals")).withColumnRenamed("state", "_state"))
    return (slopes.join(hospitals, F.col("state").eqNullSafe(F.col("_state")))
            .select("state", "hospitals", "rows",
                    F.when(F.col("xx") > 0, F.exp(F.col("xy") / F.col("xx"))).alias("charge_factor_per_star")))


RATING_EFFECT_ON_CHARGES_SQL = with_warehouse(ctes=f"""
r AS (SELECT DISTINCT provider_ccn, drg_code, state, overall_rating, {CHARGE} FROM fact_hospital
      WHERE provider_ccn IS NOT NULL AND drg_code IS NOT NULL AND state IS NOT NULL
        AND overall_rating IS NOT NULL AND {CHARGE} > 0),
d AS (SELECT provider_ccn, state, overall_rating - avg(overall_rating) OVER cell AS x,
             ln(CAST({CHARGE} AS DOUBLE)) - avg(ln(CAST({CHARGE} AS DOUBLE))) OVER cell AS y,
             min(overall_rating) OVER cell <> max(overall_rating) OVER cell AS varies
      FROM r WINDOW cell AS (PARTITION BY drg_code, state))""", select="""
SELECT state, CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals, CAST(count(*) AS BIGINT) AS "rows",
       CASE WHEN bool_or(varies) THEN exp(sum(x * y) / sum(x * x)) END AS charge_factor_per_star
FROM d GROUP BY ROLLUP (state)
""")


def shopping_savings_by_drg(wh: Warehouse) -> DataFrame:
    """What each procedure group would save if no stay cost more than its state's median charge.

    The median is the smallest charge that at least half of the rows of the
    procedure group and state don't exceed.
    """
    rows = (wh.fact_hospital.select("provider_ccn", "drg_code", "state", CHARGE, "total_discharges")
            .dropna().distinct())
    ranked = lower_counts(rows, ["drg_code", "state"], CHARGE, distinct_values=True)
    medians = (ranked.where((F.col("_lower") + F.col("_value_rows")) * 2 >= F.col("_group_rows"))
               .groupBy("drg_code", "state").agg(F.min(CHARGE).alias("median")))
    above = F.greatest(F.col(CHARGE) - F.col("median"), F.lit(0))
    sums = rows.join(medians, ["drg_code", "state"]).groupBy("drg_code").agg(
        F.count_distinct("provider_ccn").alias("hospitals"),
        F.sum(F.col(CHARGE) * F.col("total_discharges")).cast("decimal(38,2)").alias("total_billed"),
        F.sum(above * F.col("total_discharges")).cast("decimal(38,2)").alias("savings"))
    percent = round_div(F.col("savings").cast("decimal(28,2)") * 100, F.col("total_billed").cast("decimal(28,2)"), 2,
                        "decimal(19,2)")
    return sums.withColumn("savings_pct", percent)


SHOPPING_SAVINGS_BY_DRG_SQL = with_warehouse(ctes=f"""
r AS (SELECT DISTINCT provider_ccn, drg_code, state, {CHARGE} AS charge, total_discharges AS n FROM fact_hospital
      WHERE provider_ccn IS NOT NULL AND drg_code IS NOT NULL AND state IS NOT NULL
        AND {CHARGE} IS NOT NULL AND total_discharges IS NOT NULL),
m AS (SELECT drg_code, state, quantile_disc(charge, 0.5) AS median FROM r GROUP BY drg_code, state),
s AS (SELECT drg_code, count(DISTINCT provider_ccn) AS hospitals, sum({cents("charge")} * n) AS billed,
             sum(CASE WHEN charge > median THEN {cents("charge - median")} * n ELSE 0 END) AS saved
      FROM r JOIN m USING (drg_code, state) GROUP BY drg_code)""", select=f"""
SELECT drg_code, CAST(hospitals AS BIGINT) AS hospitals,
       CAST(CAST(billed AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS total_billed,
       CAST(CAST(saved AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS savings,
       {sql_round_div("100 * saved", "billed", 2, "DECIMAL(19,2)")} AS savings_pct
FROM s
""")


def charge_inflation_index(raw_inpatient: DataFrame) -> DataFrame:
    """A chained price index per state over all loaded runs.

    Each run is compared with the run before it over the hospital and
    procedure pairs that both report unambiguously, weighted by the earlier
    discharges, so pairs that come or go don't move the index. A state's index
    starts at 1 and stays where it is in a run without matched pairs.
    """
    staged = stg_inpatient_charges(raw_inpatient)
    runs = run_list(raw_inpatient.select(F.to_date("_run_date", "yyyy-MM-dd").alias("run_date")), "run_date")
    facts = F.struct(F.col("provider_state").alias("state"), F.col(CHARGE).alias("charge"),
                     F.col("total_discharges").alias("discharges"))
    usable = (staged.where("provider_ccn IS NOT NULL AND drg_code IS NOT NULL")
              .groupBy("run_date", "provider_ccn", "drg_code").agg(F.min(facts).alias("f"), F.max(facts).alias("last"))
              .where(F.col("f").eqNullSafe(F.col("last")))
              .select(run_position("run_date", runs).alias("run"), "provider_ccn", "drg_code", "f.*")
              .where("state IS NOT NULL AND charge > 0 AND discharges > 0"))
    old = usable.select((F.col("run") + 1).alias("run"), "provider_ccn", "drg_code", "state",
                        F.col("charge").alias("old_charge"), F.col("discharges").alias("weight"))
    changes = (usable.join(old, ["run", "provider_ccn", "drg_code", "state"]).groupBy("run", "state").agg(
        F.count(F.lit(1)).alias("matched_pairs"),
        (F.sum(F.col("charge") * F.col("weight")).cast("double")
         / F.sum(F.col("old_charge") * F.col("weight")).cast("double")).alias("change")))
    every_run = F.posexplode(F.array(*[F.lit(r) for r in runs]).cast("array<date>")).alias("before", "run_date")
    grid = (usable.select("state").distinct().select("state", every_run)
            .withColumn("run", F.col("before") + 1))
    so_far = Window.partitionBy("state").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(changes, ["run", "state"], "left").select(
        "run_date", "state", F.coalesce("matched_pairs", F.lit(0)).cast("bigint").alias("matched_pairs"),
        F.exp(F.sum(F.coalesce(F.log("change"), F.lit(0.0))).over(so_far)).alias("price_index"))


CHARGE_INFLATION_INDEX_SQL = with_warehouse(ctes="""
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS run
         FROM (SELECT DISTINCT run_date FROM stg_inpatient_charges)),
usable AS (
    SELECT run, provider_ccn, drg_code, min(provider_state) AS state, min(avg_submitted_charge) AS charge,
           min(total_discharges) AS n
    FROM stg_inpatient_charges JOIN runs USING (run_date)
    WHERE provider_ccn IS NOT NULL AND drg_code IS NOT NULL
    GROUP BY run, provider_ccn, drg_code
    HAVING count(*) = count(provider_state) AND count(*) = count(avg_submitted_charge)
       AND count(*) = count(total_discharges) AND min(provider_state) = max(provider_state)
       AND min(avg_submitted_charge) = max(avg_submitted_charge) AND min(total_discharges) = max(total_discharges)
       AND min(avg_submitted_charge) > 0 AND min(total_discharges) > 0),
changes AS (
    SELECT a.run, a.state, count(*) AS pairs,
           CAST(sum(a.charge * b.n) AS DOUBLE) / CAST(sum(b.charge * b.n) AS DOUBLE) AS change
    FROM usable a JOIN usable b ON b.run = a.run - 1 AND a.provider_ccn = b.provider_ccn
     AND a.drg_code = b.drg_code AND a.state = b.state
    GROUP BY a.run, a.state)""", select="""
SELECT r.run_date, s.state, CAST(coalesce(c.pairs, 0) AS BIGINT) AS matched_pairs,
       product(coalesce(c.change, 1)) OVER (PARTITION BY s.state ORDER BY r.run) AS price_index
FROM runs r CROSS JOIN (SELECT DISTINCT state FROM usable) s
LEFT JOIN changes c ON c.run = r.run AND c.state = s.state
""")
