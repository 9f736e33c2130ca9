"""Text-to-type conversions that turn malformed text into null.

Staging itself converts strictly: its ANSI casts fail the job on a malformed
value. These are for checks that list such values instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_money(c: Column | str) -> Column:
    """Exact cents, rounded half away from zero; null where the text is not a valid amount."""
    return _col(c).try_cast(MONEY)


def try_int(c: Column | str) -> Column:
    """An integer; null where the text is not a valid one."""
    return _col(c).try_cast("int")
