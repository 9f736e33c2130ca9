"""One function per corpus query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds ``documents``, ``benchmark``, ``pages`` and ``conversations``
as ``<name>.parquet``. Vocabulary files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm import (collocations, decontamination, divergence, host_rules, language_model, near_duplicates, packing,
                            pieces, sharding, token_files, url_filter, warc)
from chargewise.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
PACKED_END_ID = 1
SHARDS = 40
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents into Arrow files and report each document as read back from them."""
    return token_files.tokenise_documents(read_table(spark, tables_dir, "documents"), vocabulary_file(WORD_TOKENIZER), END_ID)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece pieces and decode them again."""
    return pieces.encode_and_decode(read_table(spark, tables_dir, "documents"), vocabulary_file(PIECE_MODEL))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure all documents and decide which to keep, by their own rules and their hosts'."""
    judged = host_rules.judge_documents(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return judged.select("row.*", *host_rules.MEASURES, "base_failed", "kept")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents with their near duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return hits.select("row.*", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items", "spans")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read each back through the capture index."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents evenly over 40 shards."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a language model learnt from nine tenths of them."""
    return language_model.score_documents(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences, similar ones together, and report where each piece lies."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, vocabulary_file(BYTE_TOKENIZER), PACKED_END_ID).drop("ids")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together most unexpectedly often."""
    return collocations.top_collocations(read_table(spark, tables_dir, "documents"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, from each other and from the language."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"))
