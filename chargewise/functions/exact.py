"""Exact decimal arithmetic: every mean, ratio and percentage is rounded once.

Spark's ``avg`` of a ``decimal(12,2)`` already rounds to six places, so a later
``round(avg(x), 2)`` would round twice (ten thousand values of 0.01 and ten
thousand and one zeros would give 0.01 instead of 0.00). The helpers here
divide with integer arithmetic on the exact decimal operands instead:
``|p| / |q|`` rounded half away from zero to ``s`` places is
``(2 * |p| * 10^s + |q|) div (2 * |q|)``, and the sign is applied afterwards.
Spark's ``div`` on decimals is exact, and everything stays inside whole-stage
code generation; money never passes through ``double``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_div_sql(num: str, den: str, places: int, result_type: str | None = None) -> str:
    """SQL text of :func:`round_div` for SQL operands (column names or expressions)."""
    scale = 10**places
    n, d = f"({num})", f"({den})"
    magnitude = f"((abs({n}) * {2 * scale} + abs({d})) div (abs({d}) * 2))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{magnitude} ELSE {magnitude} END)"
    value = f"CAST({signed} AS DECIMAL(38,0))"
    if places:
        value = f"({value} * CAST(1E-{places} AS DECIMAL({places + 1},{places})))"
    target = result_type or f"decimal(38,{places})"
    return f"CAST(CASE WHEN {d} <> 0 THEN {value} END AS {target})"


def round_div(num: Column | str, den: Column | str, places: int, result_type: str | None = None) -> Column:
    """``num / den`` rounded once, half away from zero, to ``places`` decimals.

    Null when either side is null or ``den`` is 0. ``num`` and ``den`` may be
    integral or decimal columns; the quotient is exact before the rounding.
    Operands given as text (column names or SQL) build the whole expression
    in one step, which keeps plan construction on the driver cheap.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(round_div_sql(num, den, places, result_type))
    num, den = _col(num), _col(den)
    scale = 10**places
    magnitude = F.call_function("div", F.abs(num) * F.lit(2 * scale) + F.abs(den), F.abs(den) * F.lit(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    if places:
        value = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))
    else:
        value = signed.cast("decimal(38,0)")
    out = F.when(den != 0, value)
    target = result_type or f"decimal(38,{places})"
    return out.cast(target)


def mean_rounded(c: Column | str, places: int, result_type: str | None = None) -> Column:
    """Aggregate: the exact mean of non-null values, rounded once.

    Null when the group has no non-null value.
    """
    if isinstance(c, str):
        name = f"`{c}`" if c.isidentifier() else c
        return F.expr(round_div_sql(f"sum({name})", f"count({name})", places, result_type))
    return round_div(F.sum(c), F.count(c), places, result_type)



def weighted_mean_rounded(value: Column | str, weight: Column | str, places: int,
                          result_type: str | None = None) -> Column:
    """Aggregate: ``sum(value * weight) / sum(weight)`` over rows where both are set."""
    value, weight = _col(value), _col(weight)
    both = value.isNotNull() & weight.isNotNull()
    return round_div(F.sum(F.when(both, value * weight)), F.sum(F.when(both, weight)), places, result_type)
