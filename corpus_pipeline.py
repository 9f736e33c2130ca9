"""From raw documents to training data: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that its predecessor kept. Its result is written
as a table before the next stage begins, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewise.llm import decontamination, host_rules, jobs, near_duplicates, pieces
from chargewise.llm.store import prepare, stored
from chargewise.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected host."""
    return host_rules.drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode texts into pieces and check that they decode to the same text."""
    return pieces.encode_and_decode(docs, jobs.vocabulary_file(jobs.PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the last one's stored result."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
