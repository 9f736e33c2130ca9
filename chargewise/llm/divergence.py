"""How much the sources of a language differ in their choice of words.

Each source's word counts become smoothed shares ``p`` of its language's
vocabulary, in billionths. Two sources, or a source and its whole language, are
compared by ``(p - q)^2 / q``, rounded down per word and added up.

Comparing every pair of sources word by word would touch the vocabulary once
per pair. Instead the vocabulary is ordered so that words with equal counts in
all sources are neighbours, and each source's column of counts is stored as
runs of equal values. A pair then needs one step for each stretch in which
neither changes, multiplied by the stretch's length; most words are rare and
share a few patterns, so stretches are long. The vocabulary is compared in
blocks of bounded size, and the blocks' results are added.

Null texts, languages and sources are read as empty. Words are runs of letters
and characters outside ASCII, with A-Z lower-cased. Repeated rows count again.
A source without words still appears, and a language without a vocabulary has
differences of 0. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargewise.llm.store import prepare, stored
from chargewise.llm.words import find_words

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARE_UNITS = 1_000_000_000
# A block of the vocabulary ends once it holds so many counts.
BLOCK_COUNTS = 500_000

NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term per language and source, and the documents that hold it."""
    for batch in batches:
        words = find_words(batch.column("text"), NON_LETTERS)
        if not len(words.starts):
            continue
        coded = words.strings().dictionary_encode()
        size = len(coded.dictionary)
        in_document, times = np.unique(words.text_of_word() * size + coded.indices.to_numpy(), return_counts=True)
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        seen: dict[tuple, int] = {}
        group = np.array([seen.setdefault((g["lang"], g["source"]), len(seen)) for g in groups.to_pylist()])
        found, inverse, documents = np.unique(group[in_document // size] * size + in_document % size,
                                              return_inverse=True, return_counts=True)
        langs, sources = (pa.array([key[i] for key in seen], pa.string()) for i in (0, 1))
        of_group = pa.array(found // size)
        yield pa.RecordBatch.from_arrays(
            [langs.take(of_group), sources.take(of_group), coded.dictionary.take(pa.array(found % size)).cast(pa.string()),
             pa.array(np.bincount(inverse, times).astype(np.int64)), pa.array(documents)],
            ["lang", "source", "term", "count", "documents"])


def vocabulary(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms in at least ``min_documents`` documents of a language, each with its count per source.

    Returns ``lang``, ``term``, ``total`` and ``counts``, an array of ``source`` and ``count``.
    """
    # Each batch has summed its own counts, so even a very frequent term is few rows: one shuffle serves both sums.
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long"
                              ).repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"),
                                                              F.sum("documents").alias("documents"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("count").alias("total"), F.sum("documents").alias("documents"),
        F.sort_array(F.collect_list(F.struct("source", "count"))).alias("counts"))
    return terms.where(F.col("documents") >= min_documents).drop("documents")


def share(count: Column | str, total: str, terms: str) -> Column:
    """A count's smoothed share in ``SHARE_UNITS`` parts; sums are decimals, so nothing overflows."""
    wide = F.col(count).cast("decimal(20,0)") if isinstance(count, str) else count.cast("decimal(20,0)")
    units = ((wide + 1) * F.lit(SHARE_UNITS).cast("decimal(10,0)")).cast("decimal(38,0)")
    return F.call_function("div", units, (F.col(total) + F.col(terms)).cast("decimal(38,0)")) + 1


def difference(p: str, q: str) -> Column:
    """``(p - q)^2 / q`` rounded down, for shares."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _blocks(batches: Iterator[pa.RecordBatch], block_counts: int) -> Iterator[tuple[str, pa.Array]]:
    """Stretches of the ordered vocabulary within one language: its name and the terms' counts."""
    lang, held, size = None, [], 0
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        edges = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
        for first, end in zip(edges, edges[1:]):
            if first == end:
                continue
            if held and (langs[first] != lang or size >= block_counts):
                yield lang, pa.concat_arrays(held)
                held, size = [], 0
            lang = langs[first]
            held.append(batch.column("counts").slice(first, end - first))
            size += len(held[-1].flatten())
    if held:
        yield lang, pa.concat_arrays(held)


def _runs(block_counts: int):
    """Each source's column of counts over a block of the ordered vocabulary, as runs of equal counts."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, (lang, counts) in enumerate(_blocks(batches, block_counts), first_block):
            term = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
            postings = counts.flatten()
            sources = postings.field("source").dictionary_encode()
            code, count = sources.indices.to_numpy(), postings.field("count").to_numpy()
            rows = {"lang": [], "block": [], "source": [], "ends": [], "counts": []}
            for i, source in enumerate(sources.dictionary.to_pylist()):
                column = np.zeros(len(counts), np.int64)
                column[term[code == i]] = count[code == i]
                ends = np.append(np.flatnonzero(np.diff(column)) + 1, len(column))
                for name, value in zip(rows, (lang, block, source, ends, column[ends - 1])):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, _RUNS)
    return runs


_RUNS = pa.schema([("lang", pa.string()), ("block", pa.int64()), ("source", pa.string()), ("ends", pa.list_(pa.int64())),
                   ("counts", pa.list_(pa.int64()))])


def _compare(table: pa.Table) -> pa.Table:
    """Differences of all pairs of sources over one block."""
    sources = table["source"].to_pylist()
    ends = [np.array(e) for e in table["ends"].to_pylist()]
    shares = [np.array(s) for s in table["shares"].to_pylist()]
    rows = []
    for a, b in combinations(range(len(sources)), 2):
        stops = np.union1d(ends[a], ends[b])
        p, q = shares[a][np.searchsorted(ends[a], stops)], shares[b][np.searchsorted(ends[b], stops)]
        lengths, squares = np.diff(stops, prepend=0), (p - q) ** 2
        rows += [(sources[a], sources[b], int((squares // q * lengths).sum())),
                 (sources[b], sources[a], int((squares // p * lengths).sum()))]
    columns = list(zip(*rows)) or [[], [], []]
    return pa.table({"lang": pa.repeat(table["lang"][0], len(rows)), "source": pa.array(columns[0], pa.string()),
                     "item": pa.array(columns[1], pa.string()), "value": pa.array(columns[2], pa.int64())})


def pair_differences(terms: DataFrame, groups: DataFrame, block_counts: int = BLOCK_COUNTS) -> DataFrame:
    """The difference of each source from each other one of its language: ``lang, source, item, value``.

    ``terms`` comes from :func:`vocabulary`; ``groups`` has ``lang``, ``source``, the
    source's words ``n`` and the language's number of terms ``v``.
    """
    ordered = terms.select("lang", "counts", "term").repartitionByRange("lang", "counts", "term").sortWithinPartitions(
        "lang", "counts", "term")
    runs = stored(ordered.select("lang", "counts").mapInArrow(_runs(block_counts), "lang string, block long, source string, "
                                                              "ends array<long>, counts array<long>"), "runs")
    # A source without any of a block's terms has one run of zeros there.
    blocks = runs.groupBy("lang", "block").agg(F.max(F.element_at("ends", -1)).alias("size"))
    every = blocks.join(groups, "lang").join(runs, ["lang", "block", "source"], "left").select(
        "lang", "block", "source", F.coalesce("ends", F.array("size")).alias("ends"), F.transform(
            F.coalesce("counts", F.array(F.lit(0).cast("long"))), lambda count: share(count, "n", "v")).alias("shares"))
    compared = every.groupBy("lang", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item")
    sums = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])


def typical_terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language does: ``lang, source, item, value``."""
    totals = groups.groupBy("lang").agg(F.sum("n").alias("lang_n"))
    postings = terms.select("lang", "term", "total", F.inline("counts")).join(groups, ["lang", "source"]).join(totals, "lang")
    shares = postings.select("lang", "source", F.col("term").alias("item"), share("count", "n", "v").alias("p"),
                             share("total", "lang_n", "v").alias("q"))
    return shares.where("p > q").select("lang", "source", "item", difference("p", "q").alias("value"))


def audit_sources(docs: DataFrame, top_terms: int = TOP_TERMS, block_counts: int = BLOCK_COUNTS) -> DataFrame:
    """Compare the sources of ``docs`` (``text``, ``lang``, ``source``) within each language.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has each other
    source of the language; part ``term`` the ``top_terms`` words that set a source
    apart from its language. Greater differences come first.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    terms = stored(vocabulary(texts), "vocabulary")
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"))
    words = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = stored(texts.select("lang", "source").distinct().join(words, ["lang", "source"], "left")
                    .join(sizes, "lang", "left").fillna(0, ["n", "v"]), "source-sizes")
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_differences(terms, groups, block_counts).withColumn("rank", F.row_number().over(ranks))
    typical = typical_terms(terms, groups).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(typical.withColumn("part", F.lit("term")).select(*columns)))
