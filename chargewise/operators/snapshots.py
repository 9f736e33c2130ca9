"""Operators over a table that accumulates full snapshots (runs) of a source.

Runs are few: one per monthly fetch. Their ordered list is small and bounded
by the calendar, so it is fetched once and turned into a literal lookup; all
row-level work stays in Spark. Windows used here are partitioned by the
entity key (a hospital), whose rows are bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def run_list(df: DataFrame, run_col: str) -> list:
    """The distinct run values in ascending order (one small collect)."""
    return [r[0] for r in df.select(run_col).distinct().orderBy(run_col).collect() if r[0] is not None]


def run_position(run: Column | str, runs: Sequence) -> Column:
    """1-based position of ``run`` in the ordered run list, null if absent."""
    c = F.col(run) if isinstance(run, str) else run
    if not runs:
        return F.lit(None).cast("int")
    return F.array_position(F.array(*[F.lit(r) for r in runs]), c).cast("int")


def run_at(position: Column, runs: Sequence) -> Column:
    """The run at a 1-based ``position`` of the run list (null outside it)."""
    if not runs:
        return F.lit(None)
    arr = F.array(*[F.lit(r) for r in runs])
    return F.when((position >= 1) & (position <= len(runs)), F.element_at(arr, position))


def validity_intervals(df: DataFrame, key: str, attributes: Sequence[str], run_col: str,
                       runs: Sequence) -> DataFrame:
    """Collapse per-run rows into versions with ``valid_from`` and ``valid_to``.

    ``df`` has at most one attribute set per (key, run). A version is a maximal
    stretch of consecutive runs in which the key appears with the same
    attributes (null equals null); a run without the key ends its version.
    ``valid_from`` is the first run of the version; ``valid_to`` the run after
    its last run, null when that is the newest run.
    """
    pos = run_position(run_col, runs)
    rows = df.select(key, *attributes, pos.alias("_pos"))
    # Attributes break ties, so a key with two attribute sets in one run still gets a repeatable answer.
    w = Window.partitionBy(key).orderBy("_pos", *attributes)
    same_as_prev = (F.lag("_pos").over(w) == F.col("_pos") - 1)
    for a in attributes:
        same_as_prev = same_as_prev & F.lag(a).over(w).eqNullSafe(F.col(a))
    starts = rows.withColumn("_start", F.when(F.coalesce(same_as_prev, F.lit(False)), 0).otherwise(1))
    versioned = starts.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = versioned.groupBy(key, "_version", *attributes).agg(F.min("_pos").alias("_first"),
                                                                F.max("_pos").alias("_last"))
    return spans.select(
        key, *attributes,
        run_at(F.col("_first"), runs).alias("valid_from"),
        run_at(F.col("_last") + 1, runs).alias("valid_to"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], content: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed between two snapshots.

    Rows with a null key are ignored; identical repeated rows count once. A key
    is 'changed' when both snapshots hold it and the set of contents differs,
    or when either snapshot holds several contents for it.
    """
    keys = list(keys)
    content = [c for c in content if c not in keys]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    both = (old.where(not_null).select(*keys, *content).distinct().withColumn("_side", F.lit(0))
            .unionByName(new.where(not_null).select(*keys, *content).distinct().withColumn("_side", F.lit(1))))
    packed = F.struct(*[F.col(c) for c in content])
    per_key = both.groupBy(*keys).agg(
        F.count_if(F.col("_side") == 0).alias("_n_old"),
        F.count_if(F.col("_side") == 1).alias("_n_new"),
        F.count_distinct(packed).alias("_n_contents"),
    )
    change = (F.when(F.col("_n_old") == 0, "added")
              .when(F.col("_n_new") == 0, "removed")
              .when((F.col("_n_old") > 1) | (F.col("_n_new") > 1), "changed")
              .when(F.col("_n_contents") > 1, "changed"))
    return per_key.select(*keys, change.alias("change")).where(F.col("change").isNotNull())
