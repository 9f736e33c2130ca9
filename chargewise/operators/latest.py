"""Newest row per key, as an aggregate rather than a window.

A window partitioned by the key would send every row of a key to one task, so
one hot key (or the group of null keys) could hold a third of the table in a
single task. ``max`` over a struct that leads with the ordering columns keeps
the newest row instead, and is computed partially on the map side before the
shuffle, so no task ever holds more than one row per key and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct key (nulls form a group): the greatest by ``order_by``.

    Ties on ``order_by`` are broken by the remaining columns, so the result is
    deterministic.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = order_by + rest
    packed = F.expr("max(struct(" + ", ".join(f"`{c}`" for c in fields) + "))")
    newest = df.groupBy(*keys).agg(packed.alias("_newest"))
    return newest.selectExpr(*[f"`{c}`" if c in keys else f"_newest.`{c}` AS `{c}`" for c in df.columns])
