"""Session settings and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewise.session import apply_required_conf, fresh_dir, ship_package

# Rows travel to Python in batches of at most this many rows and bytes, so a
# task's memory does not depend on how long texts are.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def prepare(spark: SparkSession) -> None:
    """Apply the settings the operators rely on and make the package importable on executors."""
    apply_required_conf(spark)
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared folder and return the written table.

    Later steps then start from the files: work is not repeated, and losing an
    executor costs only the running step.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join large ``rows`` with a stored list of ``doc_id`` (a ``left_semi`` or ``left_anti`` join).

    Spark knows a stored list's size: it sends a short one to the rows, which
    then need not be shuffled, and shuffles both sides for a longer one.
    """
    return rows.join(ids, "doc_id", how)
