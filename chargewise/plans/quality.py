"""The warehouse's declared data-quality rules, row-level violations and quarantine.

Twenty-one rules cover the raw, staging and mart layers. A failing rule fails
the monthly run; :func:`quality_violation_rows` and
:func:`quarantine_invalid_inpatient_rows` show which rows are at fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.casting import try_int, try_money
from chargewise.functions.domain import RATING_TIERS, STAR_RATINGS
from chargewise.operators import checks
from chargewise.plans.marts import Warehouse
from chargewise.plans.sqltext import with_warehouse
from chargewise.plans.staging import newest_run, stg_inpatient_charges


def _non_negative(c):
    return c >= 0


def _positive(c):
    return c > 0


def _not_null_scope(c):
    return c.isNotNull()


WAREHOUSE_RULES = [
    checks.not_null("raw_inpatient_charges", "rndrng_prvdr_ccn"),
    checks.not_null("raw_inpatient_charges", "drg_cd"),
    checks.not_null("raw_hospital_info", "facility_id"),
    checks.not_null("stg_inpatient_charges", "provider_ccn"),
    checks.not_null("stg_inpatient_charges", "drg_code"),
    checks.not_null("stg_inpatient_charges", "total_discharges"),
    checks.expression("stg_inpatient_charges", "total_discharges", _non_negative),
    checks.not_null("stg_inpatient_charges", "avg_submitted_charge"),
    checks.expression("stg_inpatient_charges", "avg_submitted_charge", _positive),
    checks.not_null("stg_inpatient_charges", "avg_medicare_payment"),
    checks.expression("stg_inpatient_charges", "avg_medicare_payment", _positive),
    checks.not_null("stg_hospital_info", "provider_ccn"),
    checks.unique("stg_hospital_info", "provider_ccn"),
    checks.accepted_values("stg_hospital_info", "overall_rating", STAR_RATINGS, where=_not_null_scope),
    checks.not_null("dim_hospital", "provider_ccn"),
    checks.unique("dim_hospital", "provider_ccn"),
    checks.accepted_values("dim_hospital", "rating_tier", RATING_TIERS),
    checks.not_null("fact_procedure_charges", "charge_id"),
    checks.unique("fact_procedure_charges", "charge_id"),
    checks.expression("fact_procedure_charges", "total_discharges", _non_negative),
    checks.expression("fact_procedure_charges", "avg_submitted_charge", _positive),
]


def rule_models(wh: Warehouse) -> dict[str, DataFrame]:
    """The model each rule reads; inpatient staging covers all runs."""
    return {
        "raw_inpatient_charges": wh.raw_inpatient,
        "raw_hospital_info": wh.raw_hospital_info,
        "stg_inpatient_charges": stg_inpatient_charges(wh.raw_inpatient),
        "stg_hospital_info": wh.hospital_info,
        "dim_hospital": wh.dim_hospital,
        "fact_procedure_charges": wh.fact,
    }


def run_quality_assertions(wh: Warehouse) -> DataFrame:
    """One row per declared rule with its failure count."""
    return checks.evaluate(rule_models(wh), WAREHOUSE_RULES)


def _sql_rule(model: str, column: str, rule: str, failures: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, '{rule}' AS rule, "
            f"CAST(({failures}) AS BIGINT) AS failures")


def _sql_rules() -> str:
    parts = []
    for r in WAREHOUSE_RULES:
        m, c = r.model, r.column
        if r.rule == checks.NOT_NULL:
            f = f"SELECT count(*) FROM {m} WHERE {c} IS NULL"
        elif r.rule == checks.UNIQUE:
            f = f"SELECT count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        elif r.rule == checks.ACCEPTED_VALUES:
            vals = ", ".join(repr(v) if isinstance(v, str) else str(v) for v in r.values)
            f = f"SELECT count(DISTINCT {c}) FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})"
        else:
            op = ">= 0" if r.predicate is _non_negative else "> 0"
            f = f"SELECT count(*) FROM {m} WHERE NOT ({c} {op})"
        parts.append(_sql_rule(m, c, r.rule, f))
    return "\nUNION ALL\n".join(parts)


def _sql_with_rules() -> str:
    body = _sql_rules()
    return with_warehouse(f"SELECT *, failures = 0 AS passed FROM ({body})")


RUN_QUALITY_ASSERTIONS_SQL = _sql_with_rules()


def _sql_rule_type(rule: str) -> str:
    body = _sql_rules()
    return with_warehouse(f"SELECT *, failures = 0 AS passed FROM ({body}) WHERE rule = '{rule}'")


CHECK_NOT_NULL_SQL = _sql_rule_type(checks.NOT_NULL)
CHECK_UNIQUE_SQL = _sql_rule_type(checks.UNIQUE)
CHECK_ACCEPTED_VALUES_SQL = _sql_rule_type(checks.ACCEPTED_VALUES)
CHECK_EXPRESSION_SQL = _sql_rule_type(checks.EXPRESSION)


# Row-level staging rules, in report order: name, column, kind.
STAGING_ROW_RULES = [
    ("provider_ccn_not_null", "provider_ccn", "not_null"),
    ("drg_code_not_null", "drg_code", "not_null"),
    ("total_discharges_not_null", "total_discharges", "not_null"),
    ("avg_submitted_charge_not_null", "avg_submitted_charge", "not_null"),
    ("avg_medicare_payment_not_null", "avg_medicare_payment", "not_null"),
    ("total_discharges_nonnegative", "total_discharges", "nonnegative"),
    ("avg_submitted_charge_positive", "avg_submitted_charge", "positive"),
    ("avg_medicare_payment_positive", "avg_medicare_payment", "positive"),
]


def _breaks(column: str, kind: str):
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "nonnegative":
        return F.coalesce(c < 0, F.lit(False))
    return F.coalesce(c <= 0, F.lit(False))


def quality_violation_rows(raw_inpatient: DataFrame) -> DataFrame:
    """One row per staged inpatient row and row-level rule it breaks (all runs)."""
    staged = stg_inpatient_charges(raw_inpatient)
    broken = F.filter(F.array(*[F.when(_breaks(col, kind), F.lit(name)) for name, col, kind in STAGING_ROW_RULES]),
                      lambda x: x.isNotNull())
    return (staged.select("provider_ccn", "drg_code", "run_date", broken.alias("_broken"))
            .where(F.size("_broken") > 0)
            .select("provider_ccn", "drg_code", "run_date", F.explode("_broken").alias("rule")))


def _sql_violations() -> str:
    parts = []
    for name, col, kind in STAGING_ROW_RULES:
        cond = {"not_null": f"{col} IS NULL", "nonnegative": f"{col} < 0", "positive": f"{col} <= 0"}[kind]
        parts.append(f"SELECT provider_ccn, drg_code, run_date, '{name}' AS rule FROM stg_inpatient_charges "
                     f"WHERE {cond}")
    return with_warehouse("\nUNION ALL\n".join(parts))


QUALITY_VIOLATION_ROWS_SQL = _sql_violations()


# Quarantine reasons, in the order they are listed.
QUARANTINE_REASONS = ["ccn_null", "drg_null", "discharges_invalid", "charge_invalid", "medicare_invalid"]
QUARANTINE_COLUMNS = ["rndrng_prvdr_ccn", "drg_cd", "tot_dschrgs", "avg_submtd_cvrd_chrg", "avg_mdcr_pymt_amt",
                      "_source_file", "_run_date"]


def quarantine_reasons(raw_inpatient: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``: the staging rules each breaks, comma-joined ('' if none)."""
    discharges = try_int("tot_dschrgs")
    charge = try_money("avg_submtd_cvrd_chrg")
    medicare = try_money("avg_mdcr_pymt_amt")
    conditions = [
        F.col("rndrng_prvdr_ccn").isNull(),
        F.col("drg_cd").isNull(),
        discharges.isNull() | (discharges < 0),
        charge.isNull() | (charge <= 0),
        medicare.isNull() | (medicare <= 0),
    ]
    reasons = F.concat_ws(",", *[F.when(c, F.lit(n)) for c, n in zip(conditions, QUARANTINE_REASONS)])
    return raw_inpatient.withColumn("reasons", reasons)


def quarantine_invalid_inpatient_rows(raw_inpatient: DataFrame) -> DataFrame:
    """Newest-run raw rows that break a staging rule, with the rules they break."""
    marked = quarantine_reasons(newest_run(raw_inpatient))
    return marked.where(F.col("reasons") != "").select(*QUARANTINE_COLUMNS, "reasons")


def split_newest_run(raw_inpatient: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged passing rows, quarantined raw rows with reasons) of the newest run.

    No rule covers the total payment, so a row is staged without it when it isn't a number.
    """
    marked = quarantine_reasons(newest_run(raw_inpatient))
    total = F.when(try_money("avg_tot_pymt_amt").isNotNull(), F.col("avg_tot_pymt_amt"))
    passing = stg_inpatient_charges(marked.where(F.col("reasons") == "").drop("reasons")
                                    .withColumn("avg_tot_pymt_amt", total))
    quarantined = marked.where(F.col("reasons") != "").select(*QUARANTINE_COLUMNS, "reasons")
    return passing, quarantined


QUARANTINE_INVALID_INPATIENT_ROWS_SQL = """
SELECT * FROM (
    SELECT rndrng_prvdr_ccn, drg_cd, tot_dschrgs, avg_submtd_cvrd_chrg, avg_mdcr_pymt_amt, _source_file, _run_date,
           concat_ws(',',
               CASE WHEN rndrng_prvdr_ccn IS NULL THEN 'ccn_null' END,
               CASE WHEN drg_cd IS NULL THEN 'drg_null' END,
               CASE WHEN coalesce(TRY_CAST(tot_dschrgs AS INTEGER) < 0, TRUE)
                         OR NOT regexp_full_match(trim(tot_dschrgs), '[+-]?[0-9]+') THEN 'discharges_invalid' END,
               CASE WHEN coalesce(TRY_CAST(avg_submtd_cvrd_chrg AS DECIMAL(12,2)) <= 0, TRUE)
                    THEN 'charge_invalid' END,
               CASE WHEN coalesce(TRY_CAST(avg_mdcr_pymt_amt AS DECIMAL(12,2)) <= 0, TRUE)
                    THEN 'medicare_invalid' END) AS reasons
    FROM raw_inpatient_charges
    WHERE _run_date = (SELECT max(_run_date) FROM raw_inpatient_charges))
WHERE reasons <> ''
"""
