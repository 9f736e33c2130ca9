"""Finding passages of benchmark items in training documents.

Words are runs of letters and digits, with A-Z lower-cased. A benchmark item is
cut into all its windows of 13 consecutive words (a shorter item is one
window). Each batch of documents becomes a shard with its own FM-index, all
windows are searched in it at once, and the places found are merged into spans
of words.

Only stretches of a shard that can hold a window are indexed: runs of words
that all occur in the benchmark, at least as long as the shortest window.
Anything else cannot be part of an occurrence, so results are the same and the
index stays small. The benchmark is taken in blocks of bounded size, so that a
task's memory depends on neither table.

Null and empty texts have no words and no hits; items without words are never
found. Rows are judged one by one, so repeated documents each get the same
result. Items with the same id count once, an item without an id has its words
hit but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewise.llm.fm_index import FmIndex
from chargewise.llm.store import prepare
from chargewise.llm.words import NON_ALPHANUMERIC, find_words

WINDOW_WORDS = 13
# Symbols of a shard's text: 0 ends it, 1 stands between runs, words follow.
FIRST_WORD = 2
BLOCK_CHARS = 4_000_000

_SPANS = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))
_SPANS_ARROW = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


@dataclass
class Phrases:
    """Distinct windows of a block of items, as symbols of the block's words."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases_of(items: list[tuple[object, str | None]], window: int = WINDOW_WORDS) -> Phrases:
    """Cut items, given as ``(id, text)``, into windows."""
    words = find_words(pa.array([text for _, text in items], pa.string()), NON_ALPHANUMERIC)
    vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
    found: dict[tuple[int, ...], set[str]] = {}
    for (item_id, _), first, end in zip(items, words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        item = (numbers[first:end] + FIRST_WORD).tolist()
        for at in range(max(len(item) - window, 0) + 1 if item else 0):
            owners = found.setdefault(tuple(item[at:at + window]), set())
            if item_id is not None:
                owners.add(str(item_id))
    lengths = np.array([len(key) for key in found], np.int64)
    windows = np.zeros((len(found), window), np.int64)
    for row, key in enumerate(found):
        windows[row, :len(key)] = key
    return Phrases(vocabulary, windows, lengths, [sorted(owners) for owners in found.values()])


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of phrases in a shard of texts: phrase, first word, end word; and the texts' word bounds."""
    words = find_words(texts, NON_ALPHANUMERIC)
    none = np.empty(0, np.int64)
    if not len(words.starts) or not len(phrases.windows):
        return none, none, none, words.bounds
    hashes = words.hashes()
    maybe = np.zeros(1 << 16, bool)
    maybe[phrases.vocabulary & np.uint64(0xFFFF)] = True
    numbers = np.zeros(len(hashes) + 1, np.int64)
    candidates = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes[candidates]), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == hashes[candidates]
    numbers[candidates[known]] = at[known] + FIRST_WORD

    inside = numbers[:-1] > 0
    begins = inside & ~np.append(False, inside[:-1])
    firsts = words.bounds[:-1][np.diff(words.bounds) > 0]
    begins[firsts] = inside[firsts]
    closes = inside & ~np.append(inside[1:], False)
    lasts = firsts[1:] - 1
    closes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    long_enough = ends - starts >= phrases.lengths.min()
    starts, ends = starts[long_enough], ends[long_enough]
    if not len(starts):
        return none, none, none, words.bounds

    # Every run is followed by a 1; places says which word each symbol is.
    sizes = ends - starts + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    text = numbers[places]
    text[offsets[1:] - 1] = 1
    index = FmIndex(np.append(text, 0), len(phrases.vocabulary) + FIRST_WORD)
    low, high = index.find(phrases.windows, phrases.lengths)
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(len(which)) + np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    found = places[index.locate(rows)]
    return which, found, found + phrases.lengths[which], words.bounds


def _search(phrases):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = phrases.value
        for batch in batches:
            which, firsts, ends, bounds = find_phrases(batch.column("text"), block)
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            order = np.argsort(firsts, kind="stable")
            which, firsts, ends = which[order], firsts[order], ends[order]
            cuts = np.searchsorted(firsts, bounds)
            for d in np.flatnonzero(np.diff(cuts)).tolist():
                part = slice(cuts[d], cuts[d + 1])
                places = zip((firsts[part] - bounds[d]).tolist(), (ends[part] - bounds[d]).tolist())
                spans[d] = merge_spans([*((s["first"], s["end"]) for s in spans[d]), *places])
                items[d] = sorted({*items[d], *(i for w in np.unique(which[part]) for i in block.items[w])})
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(np.diff(bounds), pa.int64()),
                 pa.array(spans, _SPANS_ARROW), pa.array(items, pa.list_(pa.string()))],
                ["row", "text", "n_words", "spans", "items"])
    return search


def merge_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans in order, with overlapping and touching ones made one."""
    merged: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"first": first, "end": end})
    return merged


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """For each document, where it repeats benchmark items.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``. Returns
    ``row`` (a struct of the columns named in ``keep``), ``n_words``, ``spans``
    (merged ranges of word positions), ``items`` (sorted ids), ``n_hit`` (words
    inside spans) and ``contaminated``: at least a twentieth of the words hit.
    """
    spark = docs.sparkSession
    prepare(spark)
    found = docs.select(F.struct(*keep).alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = phrases_of([(r["item_id"], r["text"]) for r in mine.select("item_id", "text").collect()])
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(phrases)), found.schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return (found.select("row", "n_words", "spans", "items", n_hit.alias("n_hit"))
            .withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat benchmark items; all others stay as they are."""
    return benchmark_hits(docs, benchmark, docs.columns).where("NOT contaminated").select("row.*")
