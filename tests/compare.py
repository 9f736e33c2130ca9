"""Compare a Spark result with a reference SQL statement run by DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from chargewise import tables

VIEWS = [tables.RAW_INPATIENT, tables.RAW_HOSPITAL_INFO, tables.RAW_PATIENT_SURVEY, tables.LANDED_PAGES, tables.LANDING_MANIFESTS]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in VIEWS:
        path = tables.table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("d", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(Decimal(v)))
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x[1] if x[0] != "f" else round(x[1], 6))) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        fa, fb = float(a[1]), float(b[1])
        if math.isnan(fa) and math.isnan(fb):
            return True
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    """The Spark result equals the SQL result: same columns, same rows."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in s_cols) for r in spark_df.collect()]
    d_cols, d_rows_raw = duck_rows(tables_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows_raw]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert all(_close(x, y) for x, y in zip(a, b)), (i, a, b)
