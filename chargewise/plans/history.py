"""Views across loaded runs: versions, changes between runs, entries and exits,
the persistent upserted fact, and unmatched or linked hospitals.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.functions.exact import mean_rounded, round_div
from chargewise.operators.components import connected_components
from chargewise.operators.latest import latest_per_key
from chargewise.operators.snapshots import run_list, run_position, snapshot_diff, validity_intervals
from chargewise.plans.marts import FACT_COLUMNS, Warehouse, fact_procedure_charges
from chargewise.plans.sqltext import mean_money, round_div as sql_round_div, with_warehouse
from chargewise.plans.staging import (HOSPITAL_ATTRIBUTE_COLUMNS, INPATIENT_SOURCE_COLUMNS, stg_inpatient_charges,
                                      typed_hospital_info)
from chargewise.session import shared_root
from chargewise.sources import store

CHARGE = "avg_submitted_charge"


def hospital_info_history(raw_info: DataFrame) -> DataFrame:
    """Versions of each facility's attributes and rating, with validity dates."""
    every_row = typed_hospital_info(raw_info)
    typed = every_row.where(F.col("provider_ccn").isNotNull())
    per_run = typed.select("provider_ccn", *HOSPITAL_ATTRIBUTE_COLUMNS, "run_date").distinct()
    runs = run_list(every_row, "run_date")
    return validity_intervals(per_run, "provider_ccn", HOSPITAL_ATTRIBUTE_COLUMNS, "run_date", runs)


_INFO_ATTRS_SQL = ", ".join(HOSPITAL_ATTRIBUTE_COLUMNS)
_INFO_SAME_SQL = " AND ".join(f"prev_{a} IS NOT DISTINCT FROM {a}" for a in HOSPITAL_ATTRIBUTE_COLUMNS)
_INFO_ORDER_SQL = ", ".join(f"{a} NULLS FIRST" for a in HOSPITAL_ATTRIBUTE_COLUMNS)
_INFO_LAGS_SQL = ", ".join(f"lag({a}) OVER w AS prev_{a}" for a in HOSPITAL_ATTRIBUTE_COLUMNS)

HOSPITAL_INFO_HISTORY_SQL = f"""
WITH typed AS (
    SELECT DISTINCT facility_id AS provider_ccn, facility_name AS hospital_name, address AS street_address,
           citytown AS city, state, zip_code AS zip, countyparish AS county, telephone_number AS phone,
           hospital_type, hospital_ownership AS ownership, emergency_services,
           CAST(nullif(hospital_overall_rating, 'Not Available') AS INTEGER) AS overall_rating,
           nullif(hospital_overall_rating_footnote, 'Not Available') AS rating_footnote,
           CAST(_run_date AS DATE) AS run_date
    FROM raw_hospital_info WHERE facility_id IS NOT NULL
),
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS pos 
         FROM (SELECT DISTINCT CAST(_run_date AS DATE) AS run_date FROM raw_hospital_info)),
lagged AS (
    SELECT t.*, r.pos, lag(r.pos) OVER w AS prev_pos, {_INFO_LAGS_SQL}
    FROM typed t JOIN runs r USING (run_date)
    WINDOW w AS (PARTITION BY provider_ccn ORDER BY r.pos, {_INFO_ORDER_SQL})
),
flagged AS (
    SELECT *, CASE WHEN prev_pos = pos - 1 AND {_INFO_SAME_SQL} THEN 0 ELSE 1 END AS start FROM lagged
),
versioned AS (
    SELECT *, sum(start) OVER (PARTITION BY provider_ccn ORDER BY pos, {_INFO_ORDER_SQL} ROWS UNBOUNDED PRECEDING)
              AS version
    FROM flagged
),
spans AS (
    SELECT provider_ccn, {_INFO_ATTRS_SQL}, min(pos) AS first_pos, max(pos) AS last_pos
    FROM versioned GROUP BY provider_ccn, version, {_INFO_ATTRS_SQL}
)
SELECT s.provider_ccn, {", ".join("s." + a for a in HOSPITAL_ATTRIBUTE_COLUMNS)},
       f.run_date AS valid_from, n.run_date AS valid_to
FROM spans s JOIN runs f ON f.pos = s.first_pos LEFT JOIN runs n ON n.pos = s.last_pos + 1
"""


def rating_changes_between_runs(raw_info: DataFrame) -> DataFrame:
    """Facilities whose star rating changed between consecutive runs (null-safe)."""
    every_row = typed_hospital_info(raw_info)
    typed = every_row.where(F.col("provider_ccn").isNotNull())
    runs = run_list(every_row, "run_date")
    ratings = typed.select("provider_ccn", "overall_rating", run_position("run_date", runs).alias("_pos"),
                           "run_date").distinct()
    before = ratings.select("provider_ccn", (F.col("_pos") + 1).alias("_pos"),
                            F.col("run_date").alias("from_run"), F.col("overall_rating").alias("old_rating"))
    after = ratings.select("provider_ccn", "_pos", F.col("run_date").alias("to_run"),
                           F.col("overall_rating").alias("new_rating"))
    pairs = before.join(after, ["provider_ccn", "_pos"])
    return (pairs.where(~F.col("old_rating").eqNullSafe(F.col("new_rating")))
            .select("provider_ccn", "from_run", "to_run", "old_rating", "new_rating"))


RATING_CHANGES_BETWEEN_RUNS_SQL = """
WITH r AS (
    SELECT DISTINCT facility_id AS provider_ccn, CAST(_run_date AS DATE) AS run_date,
           CAST(nullif(hospital_overall_rating, 'Not Available') AS INTEGER) AS rating
    FROM raw_hospital_info WHERE facility_id IS NOT NULL
),
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS pos
         FROM (SELECT DISTINCT CAST(_run_date AS DATE) AS run_date FROM raw_hospital_info)),
p AS (SELECT r.*, runs.pos FROM r JOIN runs USING (run_date))
SELECT a.provider_ccn, a.run_date AS from_run, b.run_date AS to_run, a.rating AS old_rating, b.rating AS new_rating
FROM p a JOIN p b ON a.provider_ccn = b.provider_ccn AND b.pos = a.pos + 1
WHERE a.rating IS DISTINCT FROM b.rating
"""


def hospital_entry_exit_by_run(raw_inpatient: DataFrame) -> DataFrame:
    """Per inpatient run: hospitals that entered, left or stayed since the previous run."""
    runs = run_list(raw_inpatient, "_run_date")
    spark = raw_inpatient.sparkSession
    members = (raw_inpatient.where(F.col("rndrng_prvdr_ccn").isNotNull())
               .select(run_position("_run_date", runs).alias("_pos"), F.col("rndrng_prvdr_ccn").alias("ccn"))
               .distinct())
    previous = members.select((F.col("_pos") + 1).alias("_pos"), "ccn").where(F.col("_pos") <= len(runs))
    both = (members.withColumn("_now", F.lit(True))
            .join(previous.withColumn("_before", F.lit(True)), ["_pos", "ccn"], "full"))
    counts = both.groupBy("_pos").agg(
        F.count_if(F.col("_now").isNotNull()).alias("hospitals"),
        F.count_if(F.col("_now").isNotNull() & F.col("_before").isNull()).alias("entered"),
        F.count_if(F.col("_now").isNull() & F.col("_before").isNotNull()).alias("exited"),
        F.count_if(F.col("_now").isNotNull() & F.col("_before").isNotNull()).alias("continuing"),
    )
    all_runs = spark.createDataFrame([(i + 1, r) for i, r in enumerate(runs)], "_pos int, run_date string")
    out = all_runs.join(counts, "_pos", "left")
    return out.select("run_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ["hospitals", "entered", "exited", "continuing"]]).orderBy("run_date")


HOSPITAL_ENTRY_EXIT_BY_RUN_SQL = """
WITH runs AS (SELECT _run_date AS run_date, row_number() OVER (ORDER BY _run_date) AS pos
              FROM (SELECT DISTINCT _run_date FROM raw_inpatient_charges)),
m AS (SELECT DISTINCT r.pos, c.rndrng_prvdr_ccn AS ccn FROM raw_inpatient_charges c JOIN runs r
      ON c._run_date = r.run_date WHERE c.rndrng_prvdr_ccn IS NOT NULL)
SELECT r.run_date,
       CAST((SELECT count(*) FROM m WHERE m.pos = r.pos) AS BIGINT) AS hospitals,
       CAST((SELECT count(*) FROM m WHERE m.pos = r.pos AND m.ccn NOT IN
             (SELECT ccn FROM m p WHERE p.pos = r.pos - 1)) AS BIGINT) AS entered,
       CAST((SELECT count(*) FROM m p WHERE p.pos = r.pos - 1 AND p.ccn NOT IN
             (SELECT ccn FROM m WHERE m.pos = r.pos)) AS BIGINT) AS exited,
       CAST((SELECT count(*) FROM m WHERE m.pos = r.pos AND m.ccn IN
             (SELECT ccn FROM m p WHERE p.pos = r.pos - 1)) AS BIGINT) AS continuing
FROM runs r ORDER BY r.run_date
"""


def two_newest_runs(raw_inpatient: DataFrame) -> tuple[str | None, str | None]:
    """(older, newer) of the two greatest run dates (one small collect)."""
    top = [r[0] for r in raw_inpatient.select("_run_date").distinct()
           .orderBy(F.desc("_run_date")).limit(2).collect()]
    newer = top[0] if top else None
    older = top[1] if len(top) > 1 else None
    return older, newer


def run_snapshot_diff(raw_inpatient: DataFrame) -> DataFrame:
    """Hospital and procedure rows added, removed or changed between the two newest runs."""
    older, newer = two_newest_runs(raw_inpatient)
    old = raw_inpatient.where(F.col("_run_date") == F.lit(older))
    new = raw_inpatient.where(F.col("_run_date") == F.lit(newer))
    diff = snapshot_diff(old, new, ["rndrng_prvdr_ccn", "drg_cd"], INPATIENT_SOURCE_COLUMNS)
    return diff.select(F.col("rndrng_prvdr_ccn").alias("provider_ccn"), F.col("drg_cd").alias("drg_code"),
                       "change")


_SRC_COLS_SQL = ", ".join(INPATIENT_SOURCE_COLUMNS)

RUN_SNAPSHOT_DIFF_SQL = f"""
WITH runs AS (SELECT DISTINCT _run_date FROM raw_inpatient_charges ORDER BY _run_date DESC LIMIT 2),
newr AS (SELECT max(_run_date) AS d FROM runs),
oldr AS (SELECT min(_run_date) AS d FROM runs WHERE (SELECT count(*) FROM runs) = 2),
c AS (
    SELECT DISTINCT CASE WHEN _run_date = (SELECT d FROM newr) THEN 1 ELSE 0 END AS side, {_SRC_COLS_SQL}
    FROM raw_inpatient_charges
    WHERE (_run_date = (SELECT d FROM newr) OR _run_date = (SELECT d FROM oldr))
      AND rndrng_prvdr_ccn IS NOT NULL AND drg_cd IS NOT NULL
),
k AS (
    SELECT rndrng_prvdr_ccn, drg_cd, sum(CASE WHEN side = 0 THEN 1 ELSE 0 END) AS n_old,
           sum(side) AS n_new,
           count(DISTINCT ({", ".join(c for c in INPATIENT_SOURCE_COLUMNS)})) AS n_contents
    FROM c GROUP BY rndrng_prvdr_ccn, drg_cd
)
SELECT rndrng_prvdr_ccn AS provider_ccn, drg_cd AS drg_code,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change
FROM k WHERE n_old = 0 OR n_new = 0 OR n_old > 1 OR n_new > 1 OR n_contents > 1
"""


def run_over_run_charge_changes(raw_inpatient: DataFrame) -> DataFrame:
    """Percentage change of each hospital's charge per procedure group between the two newest runs."""
    older, newer = two_newest_runs(raw_inpatient)
    rows = stg_inpatient_charges(raw_inpatient.where(F.col("_run_date").isin(older, newer)))
    rows = (rows.where(F.col("provider_ccn").isNotNull() & F.col("drg_code").isNotNull()
                       & F.col(CHARGE).isNotNull())
            .select("provider_ccn", "drg_code", CHARGE,
                    (F.date_format("run_date", "yyyy-MM-dd") == F.lit(newer)).alias("_new")).distinct())
    pairs = rows.groupBy("provider_ccn", "drg_code").agg(
        F.max(F.when(~F.col("_new"), F.col(CHARGE))).alias("old_charge"),
        F.max(F.when(F.col("_new"), F.col(CHARGE))).alias("new_charge"))
    both = pairs.where(F.col("old_charge").isNotNull() & F.col("new_charge").isNotNull())
    return both.select(
        "provider_ccn", "drg_code", F.col("old_charge").cast("decimal(12,2)"), F.col("new_charge").cast("decimal(12,2)"),
        round_div((F.col("new_charge") - F.col("old_charge")) * 100, "old_charge", 2, "decimal(20,2)")
        .alias("pct_change"))


RUN_OVER_RUN_CHARGE_CHANGES_SQL = with_warehouse(ctes="""
runs AS (SELECT DISTINCT run_date FROM stg_inpatient_charges ORDER BY run_date DESC LIMIT 2),
v AS (SELECT DISTINCT provider_ccn, drg_code, avg_submitted_charge AS x, run_date = (SELECT max(run_date) FROM runs) AS is_new
      FROM stg_inpatient_charges
      WHERE run_date IN (SELECT run_date FROM runs) AND (SELECT count(*) FROM runs) = 2
        AND provider_ccn IS NOT NULL AND drg_code IS NOT NULL AND avg_submitted_charge IS NOT NULL),
p AS (SELECT provider_ccn, drg_code, max(CASE WHEN NOT is_new THEN x END) AS old_charge,
             max(CASE WHEN is_new THEN x END) AS new_charge FROM v GROUP BY provider_ccn, drg_code)""", select=f"""
SELECT provider_ccn, drg_code, CAST(old_charge AS DECIMAL(12,2)) AS old_charge, CAST(new_charge AS DECIMAL(12,2)) AS new_charge,
       {sql_round_div("CAST((new_charge - old_charge) * 100 AS HUGEINT) * 100", "CAST(old_charge * 100 AS HUGEINT)",
                      2, "DECIMAL(20,2)")} AS pct_change
FROM p WHERE old_charge IS NOT NULL AND new_charge IS NOT NULL
""")


def drg_charge_trend_by_run(raw_inpatient: DataFrame) -> DataFrame:
    """Rows, hospitals and mean charge per procedure group and run."""
    staged = stg_inpatient_charges(raw_inpatient)
    return staged.groupBy("drg_code", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("provider_ccn").alias("hospitals"),
        mean_rounded(CHARGE, 2, "decimal(12,2)").alias("avg_charge"))


DRG_CHARGE_TREND_BY_RUN_SQL = with_warehouse(f"""
SELECT drg_code, run_date, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(DISTINCT provider_ccn) AS BIGINT) AS hospitals,
       {mean_money(CHARGE, 2, "DECIMAL(12,2)")} AS avg_charge
FROM stg_inpatient_charges GROUP BY drg_code, run_date
""")


def fact_rows_of_run(raw_inpatient: DataFrame, run_date: str) -> DataFrame:
    """The charge fact of one run, one row per charge id (exact repeats once)."""
    facts = fact_procedure_charges(stg_inpatient_charges(raw_inpatient.where(F.col("_run_date") == run_date)))
    return latest_per_key(facts, ["charge_id"], ["run_date"])


def upsert_latest(current: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``updates`` replace or add keys; other keys of ``current`` stay."""
    if current is None:
        return updates
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates)


FACT_BUCKETS = 64


def merge_into_fact(path: str, updates: DataFrame, buckets: int = FACT_BUCKETS) -> list[int]:
    """Upsert fact rows into the table at ``path``, which is stored in buckets of ``charge_id``.

    Only buckets with a new or changed row are read in full and written again;
    returns their numbers. ``buckets`` must stay the same for a table.
    """
    spark = updates.sparkSession
    shared_root(spark)
    rows = updates.select(*FACT_COLUMNS, F.pmod(F.hash("charge_id"), F.lit(buckets)).alias("bucket")).checkpoint()
    if store.latest(spark, path) is None:
        store.commit(rows, path, "bucket", store.stage(rows, path, "bucket"))
        return list(range(buckets))
    current = store.read(spark, path)
    changed = sorted(r["bucket"] for r in rows.join(current, _same_rows(rows, current), "left_anti")
                     .select("bucket").distinct().collect())
    if changed:
        affected = F.col("bucket").isin(changed)
        merged = upsert_latest(current.where(affected), rows.where(affected), "charge_id")
        store.commit(merged, path, "bucket", store.stage(merged, path, "bucket"))
    return changed


def _same_rows(a: DataFrame, b: DataFrame) -> Column:
    """Equal charge ids whose other columns agree too, nulls included."""
    return reduce(and_, [a[c].eqNullSafe(b[c]) for c in FACT_COLUMNS[1:]], (a["charge_id"] == b["charge_id"])
                  & (a["bucket"] == b["bucket"]))


_FACT_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in FACT_COLUMNS[1:])

FACT_UPSERT_MERGE_SQL = with_warehouse(ctes=f"""
all_facts AS (
    SELECT md5(coalesce(provider_ccn, '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(drg_code, '_dbt_utils_surrogate_key_null_')) AS charge_id,
           provider_ccn, drg_code, run_date, total_discharges,
           avg_submitted_charge, avg_total_payment, avg_medicare_payment,
           CAST(avg_total_payment * total_discharges AS DECIMAL(24,2)) AS est_total_revenue,
           CAST(avg_submitted_charge - avg_medicare_payment AS DECIMAL(14,2)) AS charge_to_payment_gap,
           {sql_round_div("CAST(avg_medicare_payment * 100 AS HUGEINT) * 100",
                          "CAST(avg_submitted_charge * 100 AS HUGEINT)", 2, "DECIMAL(19,2)")} AS medicare_pct_of_charge
    FROM stg_inpatient_charges
)""", select=f"""
SELECT {", ".join(FACT_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY charge_id ORDER BY {_FACT_ORDER_SQL}) AS rn FROM all_facts)
WHERE rn = 1
""")


def unmatched_hospitals(wh: Warehouse) -> DataFrame:
    """Charge hospitals without a quality record and quality records without charges."""
    charges = (wh.newest_charges.where(F.col("provider_ccn").isNotNull()).groupBy("provider_ccn")
               .agg(F.min("provider_name").alias("_charge_name")))
    info = (wh.hospital_info.where(F.col("provider_ccn").isNotNull())
            .select("provider_ccn", F.col("hospital_name").alias("_info_name")))
    both = charges.withColumn("_c", F.lit(True)).join(info.withColumn("_i", F.lit(True)), "provider_ccn", "full")
    side = F.when(F.col("_i").isNull(), "charges_only").when(F.col("_c").isNull(), "info_only")
    name = F.when(F.col("_i").isNull(), F.col("_charge_name")).otherwise(F.col("_info_name"))
    return both.select("provider_ccn", side.alias("side"), name.alias("hospital_name")).where(
        F.col("side").isNotNull())


UNMATCHED_HOSPITALS_SQL = with_warehouse("""
SELECT provider_ccn, 'charges_only' AS side, min(provider_name) AS hospital_name FROM newest_inpatient
WHERE provider_ccn IS NOT NULL
  AND provider_ccn NOT IN (SELECT provider_ccn FROM stg_hospital_info WHERE provider_ccn IS NOT NULL)
GROUP BY provider_ccn
UNION ALL
SELECT provider_ccn, 'info_only' AS side, hospital_name FROM stg_hospital_info
WHERE provider_ccn IS NOT NULL
  AND provider_ccn NOT IN (SELECT provider_ccn FROM newest_inpatient WHERE provider_ccn IS NOT NULL)
""")


def address_key(address: str, zip_code: str):
    """Normalised street address and five-digit ZIP; null when either is missing."""
    street = F.upper(F.trim(F.regexp_replace(F.col(address), r"\s+", " ")))
    zip5 = F.substring(F.trim(F.col(zip_code)), 1, 5)
    return F.when(F.col(address).isNotNull() & F.col(zip_code).isNotNull(), F.concat_ws("|", street, zip5))


def facility_identity_components(raw_info: DataFrame) -> DataFrame:
    """Facilities linked transitively by a shared street address and ZIP in any run."""
    facilities = raw_info.where(F.col("facility_id").isNotNull())
    edges = facilities.select("facility_id", address_key("address", "zip_code").alias("_key"))
    labels = connected_components(edges, "facility_id", "_key")
    everyone = facilities.select("facility_id").distinct()
    labelled = (everyone.join(labels, "facility_id", "left")
                .withColumn("component_id", F.coalesce("component", "facility_id")))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return (labelled.join(sizes, "component_id")
            .select(F.col("facility_id").alias("provider_ccn"), "component_id", "component_size"))


FACILITY_IDENTITY_COMPONENTS_SQL = r"""
WITH RECURSIVE f AS (
    SELECT DISTINCT facility_id,
           CASE WHEN address IS NOT NULL AND zip_code IS NOT NULL THEN
                upper(trim(regexp_replace(address, '\s+', ' ', 'g'))) || '|' || substr(trim(zip_code), 1, 5) END AS k
    FROM raw_hospital_info WHERE facility_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.facility_id AS a, b.facility_id AS b FROM f a JOIN f b ON a.k = b.k
),
reach(a, b) AS (
    SELECT DISTINCT facility_id, facility_id FROM f
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
),
comp AS (SELECT a AS provider_ccn, min(b) AS component_id FROM reach GROUP BY a)
SELECT provider_ccn, component_id,
       CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM comp
"""
