"""Running per-procedure-group charge statistics over arriving raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewise.functions.exact import round_div
from chargewise.plans.sqltext import mean_money, with_warehouse
from chargewise.plans.staging import stg_inpatient_charges

CHARGE = "avg_submitted_charge"


def running_drg_stats(staged: DataFrame) -> DataFrame:
    """Mergeable per-code state: counts, sums and extremes (the mean is derived later)."""
    return staged.groupBy("drg_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_discharges").cast("bigint").alias("total_discharges"),
        F.min(CHARGE).alias("min_charge"),
        F.max(CHARGE).alias("max_charge"),
        F.sum(CHARGE).alias("_charge_sum"),
        F.count(CHARGE).alias("_charge_n"),
    )


def finish_drg_stats(state: DataFrame) -> DataFrame:
    """The published statistics: exact mean rounded once from the kept sums."""
    return state.select(
        "drg_code", "rows", "total_discharges",
        F.col("min_charge").cast("decimal(12,2)").alias("min_charge"),
        F.col("max_charge").cast("decimal(12,2)").alias("max_charge"),
        round_div("_charge_sum", "_charge_n", 2, "decimal(12,2)").alias("avg_charge"),
    )


def stream_drg_charge_stats(spark: SparkSession, raw_folder: str, raw_schema: StructType, file_glob: str,
                            output_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream raw inpatient rows, keep per-code statistics current, return the final table."""
    reader = spark.readStream.schema(raw_schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(raw_folder)
    state = running_drg_stats(stg_inpatient_charges(stream))

    def publish_stats(batch: DataFrame, _batch_id: int) -> None:
        finish_drg_stats(batch).write.mode("overwrite").parquet(output_path)

    query = (state.writeStream.outputMode("complete").foreachBatch(publish_stats)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(output_path)


STREAM_DRG_CHARGE_STATS_SQL = with_warehouse(f"""
SELECT drg_code, CAST(count(*) AS BIGINT) AS "rows", CAST(sum(total_discharges) AS BIGINT) AS total_discharges,
       CAST(min({CHARGE}) AS DECIMAL(12,2)) AS min_charge, CAST(max({CHARGE}) AS DECIMAL(12,2)) AS max_charge,
       {mean_money(CHARGE, 2, "DECIMAL(12,2)")} AS avg_charge
FROM stg_inpatient_charges GROUP BY drg_code
""")
