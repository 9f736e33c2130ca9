"""Structured Streaming over landed pages: loading runs as they land, and
running quality counts per run.

Both jobs read the landing folder as a file stream, so a page file is read
once as it arrives; progress lives in the query's checkpoint folder, and a
restarted query resumes after the last committed micro-batch without skipping
or repeating files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewise.files import exists
from chargewise.functions.payload import SHAPE_INVALID, lower_keys, parse_pages
from chargewise.sources import loads
from chargewise.sources.landing import manifest_totals


def page_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*",
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed page rows from the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# --- Loading runs as they land -----------------------------------------------------------------

class RunCommitter:
    """``foreachBatch`` sink: keeps arrived pages and commits runs that reconcile.

    Each micro-batch's pages are written under ``pages/batch=<id>``,
    partitioned by run (overwritten when a batch is replayed after a restart,
    so nothing is doubled). Then every run with a manifest is checked whose
    pages or manifest total changed since its last check, so a manifest may
    arrive long after its pages. A run is committed, by replacing its partition
    of the raw table, once all its pages are valid JSON and its record count
    equals the manifest total. Of a page sent again, the newest copy counts.
    Runs that never reconcile leave no rows.
    """

    def __init__(self, read_manifests: Callable[[], DataFrame], raw_path: str, work_dir: str,
                 dataset: str = "inpatient"):
        self.read_manifests = read_manifests
        self.raw_path = raw_path
        self.work_dir = work_dir
        self.dataset = dataset

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("dataset") == self.dataset)
        if not arrived.isEmpty():
            # Partitioned by run, so a commit reads only the pages of the run it checks.
            arrived.write.mode("overwrite").partitionBy("run_date").parquet(f"{self.work_dir}/pages/batch={batch_id}")
        self.commit_ready(batch.sparkSession)

    def commit_ready(self, spark: SparkSession) -> None:
        """Check all runs that have a manifest and are new or changed since their last check."""
        if not exists(spark, f"{self.work_dir}/pages"):
            return
        pages = spark.read.parquet(f"{self.work_dir}/pages").withColumn("batch", F.col("batch").cast("bigint"))
        manifests = self.read_manifests().where(F.col("dataset") == self.dataset)
        states = (pages.groupBy("run_date").agg(F.max("batch").alias("batch"))
                  .join(manifest_totals(manifests).select("run_date", "rows"), "run_date"))
        if exists(spark, f"{self.work_dir}/checked"):
            states = states.join(spark.read.parquet(f"{self.work_dir}/checked"), states.columns, "left_anti")
        for state in states.orderBy("run_date").collect():
            of_run = pages.where(F.col("run_date") == state["run_date"])
            newest = of_run.groupBy("path").agg(F.max("batch").alias("batch"))
            copies = of_run.join(newest, ["path", "batch"]).dropDuplicates(["path"]).drop("batch")
            loads.load_run(copies, manifests, self.raw_path, self.dataset, f"{self.work_dir}/commit-{state['batch']}",
                           run_date=state["run_date"], strict=False)
            spark.createDataFrame([state], states.schema).write.mode("append").parquet(f"{self.work_dir}/checked")


def stream_pages_to_raw(spark: SparkSession, page_folder: str, page_schema: StructType, file_glob: str,
                        read_manifests: Callable[[], DataFrame], raw_path: str, work_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the page stream until every available file is processed; return the raw table."""
    committer = RunCommitter(read_manifests, raw_path, work_dir)
    query = (page_stream(spark, page_folder, page_schema, file_glob, files_per_batch)
             .writeStream.foreachBatch(committer)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    # Manifests may have arrived without any new page.
    committer.commit_ready(spark)
    return loads.read_raw_table(spark, raw_path)


# --- Running quality counts --------------------------------------------------------------------

def page_quality(pages: DataFrame) -> DataFrame:
    """Per page: readable or not, records and the record-level faults it holds."""
    parsed = parse_pages(pages)
    records = F.transform("records", lambda r: lower_keys(r))

    def count_where(pred):
        return F.size(F.filter(records, pred))

    def bad_charge(r):
        charge = r["avg_submtd_cvrd_chrg"].try_cast("decimal(38,18)")
        return charge.isNull() | (charge <= 0)

    readable = F.col("shape") != SHAPE_INVALID
    return parsed.select(
        "run_date",
        F.when(readable, 0).otherwise(1).alias("unreadable"),
        F.when(readable, F.col("record_count")).otherwise(0).alias("records"),
        F.when(readable, count_where(lambda r: r["rndrng_prvdr_ccn"].isNull())).otherwise(0).alias("missing_ccn"),
        F.when(readable, count_where(lambda r: r["drg_cd"].isNull())).otherwise(0).alias("missing_drg"),
        F.when(readable, count_where(bad_charge)).otherwise(0).alias("bad_charge"),
    )


def quality_counts(per_page: DataFrame) -> DataFrame:
    return per_page.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("unreadable").cast("bigint").alias("unreadable_pages"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("missing_ccn").cast("bigint").alias("missing_ccn"),
        F.sum("missing_drg").cast("bigint").alias("missing_drg"),
        F.sum("bad_charge").cast("bigint").alias("bad_charge"),
    )


def stream_quality_monitor(spark: SparkSession, page_folder: str, page_schema: StructType, file_glob: str,
                           output_path: str, checkpoint: str) -> DataFrame:
    """Keep per-run quality counts of arriving inpatient pages current; return the final counts.

    The counts are a streaming aggregation whose state is checkpointed; each
    micro-batch replaces the published result table with the complete counts.
    """
    stream = page_stream(spark, page_folder, page_schema, file_glob).where(F.col("dataset") == "inpatient")
    counts = quality_counts(page_quality(stream))

    def publish_counts(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish_counts)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(output_path)
