"""Building blocks for the reference SQL that states what each query returns.

Every query with a closed-form result carries a reference statement in plain
SQL over the four input tables (registered as views under their own names),
written for DuckDB. The statements share the staging and mart definitions
below, and one exact rounding rule: a quotient of two integers is rounded
once, half away from zero, with integer arithmetic, because DuckDB's decimal
division returns a double.
"""

from __future__ import annotations


def round_div(num: str, den: str, places: int, sql_type: str) -> str:
    """SQL for ``num / den`` rounded once to ``places``; both are exact integers."""
    m = 10**places
    return (f"(CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({num}) * sign({den}) * "
            f"((2 * abs({num}) * {m} + abs({den})) // (2 * abs({den}))) AS DECIMAL(38,0)) / {m} "
            f"AS {sql_type}) END)")


def cents(expr: str) -> str:
    """Exact integer cents of a ``DECIMAL(p,2)`` expression."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def mean_money(expr: str, places: int, sql_type: str) -> str:
    """Aggregate: exact mean of a 2-place decimal, rounded once."""
    return round_div(f"sum({cents(expr)})", f"100 * count({expr})", places, sql_type)


# Staging and marts, as common table expressions. Staged inpatient rows of the
# newest run feed the marts. When a facility has several rows in its newest
# run, the greatest row by every staged column in order is kept, as in Spark.
WAREHOUSE_CTES = """
stg_inpatient_charges AS (
    SELECT rndrng_prvdr_ccn AS provider_ccn, rndrng_prvdr_org_name AS provider_name,
           rndrng_prvdr_city AS provider_city, rndrng_prvdr_st AS provider_street,
           rndrng_prvdr_state_abrvtn AS provider_state, rndrng_prvdr_state_fips AS provider_state_fips,
           rndrng_prvdr_zip5 AS provider_zip, rndrng_prvdr_ruca AS ruca_code,
           rndrng_prvdr_ruca_desc AS ruca_description, drg_cd AS drg_code, drg_desc AS drg_description,
           CAST(tot_dschrgs AS INTEGER) AS total_discharges,
           CAST(avg_submtd_cvrd_chrg AS DECIMAL(12,2)) AS avg_submitted_charge,
           CAST(avg_tot_pymt_amt AS DECIMAL(12,2)) AS avg_total_payment,
           CAST(avg_mdcr_pymt_amt AS DECIMAL(12,2)) AS avg_medicare_payment,
           CAST(_run_date AS DATE) AS run_date
    FROM raw_inpatient_charges
),
newest_inpatient AS (
    SELECT * FROM stg_inpatient_charges
    WHERE run_date = (SELECT CAST(max(_run_date) AS DATE) FROM raw_inpatient_charges)
),
stg_hospital_info AS (
    SELECT provider_ccn, hospital_name, street_address, city, state, zip, county, phone,
           hospital_type, ownership, emergency_services, overall_rating, rating_footnote, run_date
    FROM (
        SELECT facility_id AS provider_ccn, facility_name AS hospital_name, address AS street_address,
               citytown AS city, state, zip_code AS zip, countyparish AS county,
               telephone_number AS phone, hospital_type, hospital_ownership AS ownership,
               emergency_services,
               CAST(nullif(hospital_overall_rating, 'Not Available') AS INTEGER) AS overall_rating,
               nullif(hospital_overall_rating_footnote, 'Not Available') AS rating_footnote,
               CAST(_run_date AS DATE) AS run_date,
               row_number() OVER (PARTITION BY facility_id ORDER BY _run_date DESC, _source_file DESC,
                   facility_name DESC NULLS LAST, address DESC NULLS LAST, citytown DESC NULLS LAST,
                   state DESC NULLS LAST, zip_code DESC NULLS LAST, countyparish DESC NULLS LAST,
                   telephone_number DESC NULLS LAST, hospital_type DESC NULLS LAST,
                   hospital_ownership DESC NULLS LAST, emergency_services DESC NULLS LAST,
                   CAST(nullif(hospital_overall_rating, 'Not Available') AS INTEGER) DESC NULLS LAST,
                   nullif(hospital_overall_rating_footnote, 'Not Available') DESC NULLS LAST) AS rn
        FROM raw_hospital_info
    ) WHERE rn = 1
),
dim_hospital AS (
    SELECT c.provider_ccn, coalesce(i.hospital_name, c.provider_name) AS hospital_name,
           c.provider_city AS city, c.provider_state AS state, c.provider_zip AS zip,
           c.ruca_code, c.ruca_description, i.hospital_type, i.ownership, i.emergency_services,
           i.overall_rating, i.county, i.phone,
           CASE WHEN i.overall_rating >= 4 THEN 'High' WHEN i.overall_rating = 3 THEN 'Average'
                WHEN i.overall_rating <= 2 THEN 'Low' ELSE 'Not Rated' END AS rating_tier
    FROM (SELECT DISTINCT provider_ccn, provider_name, provider_city, provider_state, provider_zip,
                          ruca_code, ruca_description FROM newest_inpatient) c
    LEFT JOIN stg_hospital_info i ON c.provider_ccn = i.provider_ccn
),
dim_drg AS (
    SELECT DISTINCT drg_code, drg_description,
           CASE WHEN drg_description IS NULL THEN NULL
                WHEN strpos(drg_description, ' ') > 0 THEN left(drg_description, strpos(drg_description, ' ') - 1)
                WHEN length(drg_description) = 0 THEN ''
                ELSE left(drg_description, length(drg_description) - 1) END AS drg_prefix
    FROM newest_inpatient
),
fact_procedure_charges AS (
    SELECT md5(coalesce(provider_ccn, '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(drg_code, '_dbt_utils_surrogate_key_null_')) AS charge_id,
           provider_ccn, drg_code, run_date, total_discharges,
           avg_submitted_charge, avg_total_payment, avg_medicare_payment,
           CAST(avg_total_payment * total_discharges AS DECIMAL(24,2)) AS est_total_revenue,
           CAST(avg_submitted_charge - avg_medicare_payment AS DECIMAL(14,2)) AS charge_to_payment_gap,
           """ + round_div("CAST(avg_medicare_payment * 100 AS HUGEINT) * 100",
                           "CAST(avg_submitted_charge * 100 AS HUGEINT)", 2, "DECIMAL(19,2)") + """ AS medicare_pct_of_charge
    FROM newest_inpatient
),
fact_hospital AS (
    SELECT f.*, h.hospital_name, h.city, h.state, h.zip, h.ruca_code, h.ruca_description,
           h.hospital_type, h.ownership, h.emergency_services, h.overall_rating, h.county,
           h.phone, h.rating_tier
    FROM fact_procedure_charges f JOIN dim_hospital h ON f.provider_ccn = h.provider_ccn
),
rpt_charge_variation AS (
    SELECT f.drg_code, d.drg_description, f.state, f.rating_tier,
           CAST(count(DISTINCT f.provider_ccn) AS BIGINT) AS hospital_count,
           CAST(sum(f.total_discharges) AS BIGINT) AS total_discharges,
           """ + mean_money("f.avg_submitted_charge", 2, "DECIMAL(12,2)") + """ AS avg_charge,
           CAST(min(f.avg_submitted_charge) AS DECIMAL(12,2)) AS min_charge,
           CAST(max(f.avg_submitted_charge) AS DECIMAL(12,2)) AS max_charge,
           CAST(max(f.avg_submitted_charge) - min(f.avg_submitted_charge) AS DECIMAL(14,2)) AS charge_range,
           """ + mean_money("f.avg_medicare_payment", 2, "DECIMAL(12,2)") + """ AS avg_medicare_payment,
           """ + mean_money("f.medicare_pct_of_charge", 2, "DECIMAL(19,2)") + """ AS avg_medicare_pct
    FROM fact_hospital f JOIN dim_drg d ON f.drg_code = d.drg_code
    GROUP BY f.drg_code, d.drg_description, f.state, f.rating_tier
)
"""


def with_warehouse(select: str, ctes: str = "") -> str:
    """A full statement: the warehouse CTEs, any further ``ctes``, then ``select``."""
    extra = ",\n" + ctes.strip() if ctes.strip() else ""
    return "WITH " + WAREHOUSE_CTES.strip() + extra + "\n" + select.strip() + "\n"
