"""Staging models: renamed, typed views over the all-text raw tables.

Staging is the only place where types change. Identifiers, ZIP, FIPS and RUCA
codes stay text (``"003"`` keeps its zeros); discharges become integers,
amounts exact cents, run dates dates. Casts are strict, so a malformed value
fails the job that reads it: blanks around a number are accepted, thousands
separators are not, and dates must read ``yyyy-MM-dd``. The conversions are one
SQL projection, so building the plan takes a single call into the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.casting import MONEY
from chargewise.operators.latest import latest_per_key

# Raw inpatient column -> staged name, for the text columns copied unchanged.
INPATIENT_TEXT_COLUMNS = [
    ("rndrng_prvdr_ccn", "provider_ccn"),
    ("rndrng_prvdr_org_name", "provider_name"),
    ("rndrng_prvdr_city", "provider_city"),
    ("rndrng_prvdr_st", "provider_street"),
    ("rndrng_prvdr_state_abrvtn", "provider_state"),
    ("rndrng_prvdr_state_fips", "provider_state_fips"),
    ("rndrng_prvdr_zip5", "provider_zip"),
    ("rndrng_prvdr_ruca", "ruca_code"),
    ("rndrng_prvdr_ruca_desc", "ruca_description"),
    ("drg_cd", "drg_code"),
    ("drg_desc", "drg_description"),
]

# Raw inpatient amount column -> staged name; each becomes decimal(12,2).
INPATIENT_MONEY_COLUMNS = [
    ("avg_submtd_cvrd_chrg", "avg_submitted_charge"),
    ("avg_tot_pymt_amt", "avg_total_payment"),
    ("avg_mdcr_pymt_amt", "avg_medicare_payment"),
]

# The fifteen source columns of an inpatient record, in the order the source sends them.
INPATIENT_SOURCE_COLUMNS = [
    "rndrng_prvdr_ccn", "rndrng_prvdr_org_name", "rndrng_prvdr_st", "rndrng_prvdr_city",
    "rndrng_prvdr_state_abrvtn", "rndrng_prvdr_state_fips", "rndrng_prvdr_zip5", "rndrng_prvdr_ruca",
    "rndrng_prvdr_ruca_desc", "drg_cd", "drg_desc", "tot_dschrgs", "avg_submtd_cvrd_chrg",
    "avg_tot_pymt_amt", "avg_mdcr_pymt_amt",
]

# The source columns of a hospital information record, in source order.
HOSPITAL_SOURCE_COLUMNS = [
    "facility_id", "facility_name", "address", "citytown", "state", "zip_code", "countyparish",
    "telephone_number", "hospital_type", "hospital_ownership", "emergency_services",
    "meets_interop_criteria", "hospital_overall_rating", "hospital_overall_rating_footnote",
]

# Raw hospital information column -> staged name, text copied unchanged.
HOSPITAL_TEXT_COLUMNS = [
    ("facility_id", "provider_ccn"),
    ("facility_name", "hospital_name"),
    ("address", "street_address"),
    ("citytown", "city"),
    ("state", "state"),
    ("zip_code", "zip"),
    ("countyparish", "county"),
    ("telephone_number", "phone"),
    ("hospital_type", "hospital_type"),
    ("hospital_ownership", "ownership"),
    ("emergency_services", "emergency_services"),
]

NOT_AVAILABLE = "Not Available"

HOSPITAL_ATTRIBUTE_COLUMNS = [name for _, name in HOSPITAL_TEXT_COLUMNS[1:]] + ["overall_rating", "rating_footnote"]


def stg_inpatient_charges(raw_inpatient: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every raw inpatient row, renamed and typed, with the raw columns in ``keep``; no filter and no dedup."""
    cols = [f"`{raw}` AS {name}" for raw, name in INPATIENT_TEXT_COLUMNS]
    cols.append("CAST(tot_dschrgs AS INT) AS total_discharges")
    cols += [f"CAST(`{raw}` AS {MONEY}) AS {name}" for raw, name in INPATIENT_MONEY_COLUMNS]
    cols.append("to_date(_run_date, 'yyyy-MM-dd') AS run_date")
    return raw_inpatient.selectExpr(*cols, *keep)


def newest_run(raw: DataFrame, run_col: str = "_run_date") -> DataFrame:
    """Rows of the greatest run (text order is date order for YYYY-MM-DD).

    The newest run is a scalar subquery, so a table partitioned by run date
    reads only that partition.
    """
    latest = raw.select(F.max(run_col)).scalar()
    return raw.where(F.col(run_col) == latest)


def newest_inpatient(raw_inpatient: DataFrame) -> DataFrame:
    """Staged inpatient rows of the newest loaded run."""
    return stg_inpatient_charges(newest_run(raw_inpatient))


def typed_hospital_info(raw_info: DataFrame) -> DataFrame:
    """Every raw hospital information row, renamed and typed, with lineage kept."""
    cols = [f"`{raw}` AS {name}" for raw, name in HOSPITAL_TEXT_COLUMNS]
    cols.append(f"CAST(nullif(hospital_overall_rating, '{NOT_AVAILABLE}') AS INT) AS overall_rating")
    cols.append(f"nullif(hospital_overall_rating_footnote, '{NOT_AVAILABLE}') AS rating_footnote")
    cols.append("to_date(_run_date, 'yyyy-MM-dd') AS run_date")
    cols += ["_run_date", "_source_file"]
    return raw_info.selectExpr(*cols)


STG_HOSPITAL_COLUMNS = ["provider_ccn", "hospital_name", "street_address", "city", "state", "zip", "county",
                        "phone", "hospital_type", "ownership", "emergency_services", "overall_rating",
                        "rating_footnote", "run_date"]


def newest_hospital_rows(typed: DataFrame) -> DataFrame:
    """The newest row per facility with its lineage; merging such rows with those of more runs gives the newest of all."""
    return latest_per_key(typed, ["provider_ccn"], ["_run_date", "_source_file"])


def stg_hospital_info(raw_info: DataFrame) -> DataFrame:
    """The newest row per facility over all runs (null ids form one group).

    A facility missing from the newest run keeps its older row. Ratings are
    typed for every row, so a malformed rating anywhere fails the job.
    """
    return newest_hospital_rows(typed_hospital_info(raw_info)).select(*STG_HOSPITAL_COLUMNS)
