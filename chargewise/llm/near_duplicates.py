"""Near-duplicate documents found with SetSketch registers.

A document's set holds its distinct five-word shingles. Each of 128 registers
keeps the smallest of exponentially distributed hash values of the set, cut
down to its exponent in base 1.001: registers of a union are the smaller
minima of its parts (sketches merge), and two sets agree in a register about
as often as they overlap. Documents then pass through four steps:

1. Documents with equal sets collapse into the one with the smallest id, so
   thousands of exact copies cost as much as one document.
2. Registers are banded: documents that agree in all four registers of a band
   meet in a bucket. 32 bands miss a pair at the threshold about five times in
   a million, and more similar pairs far more rarely.
3. Each candidate pair gets a joint maximum-likelihood estimate of its
   similarity from how many registers are equal, larger and smaller; only
   pairs far below the threshold (five standard errors) are dropped.
4. The others are confirmed on the full sets rebuilt from the texts.

A bucket is never expanded into all its pairs. Its members are first compared
with one centre, and confirmed links are merged into groups. Where a bucket
still holds several groups, their documents are compared on their full sets in
blocks of bounded size, which return one link per document at most. Each
colliding pair is thus either compared or already connected, so groups are the
same as if all pairs had been compared.

Nulls, empty texts and texts without words have an empty set and link with
nothing. Fewer than five words count as one shingle. Rows with the same id are
the same document and share its fate; a row without an id stays alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.store import by_id, prepare, stored
from chargewise.llm.words import find_words, mix
from chargewise.operators.components import components_of_links

SHINGLE_WORDS = 5
BANDS = 32
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001
RATE = 20.0
TOP_REGISTER = 65535
BLOCK_DOCUMENTS = 256

_WORD_FACTORS = mix(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_FACTORS = (mix(np.arange(1001, 1001 + REGISTERS, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFTS = mix(np.arange(5001, 5001 + REGISTERS, dtype=np.uint64)).astype(np.uint32)[:, None]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes."""
    words = find_words(texts)
    hashes = words.hashes()
    n = len(hashes) - SHINGLE_WORDS + 1
    runs = np.zeros(max(n, 0), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        runs += hashes[k:k + len(runs)] * factor
    runs = mix(runs)
    for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - first >= SHINGLE_WORDS:
            found = np.sort(runs[first:end - SHINGLE_WORDS + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif end > first:
            short = (hashes[first:end] * _WORD_FACTORS[:end - first]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(end - first)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(lowest, (values[None, at:at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP_REGISTER).astype("<u2")


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, sketches = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            if len(shingles):
                prints.append(np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).tobytes())
                sketches.append(registers(shingles).tobytes())
            else:
                prints.append(None)
                sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "fingerprint", "sketch"])


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarities of sketched pairs by maximum likelihood.

    ``a`` and ``b`` hold one row of registers per pair. Given both set sizes,
    the chances that a register is larger on one side or equal depend on the
    similarity alone; the likelihood is concave, and halving steps find its top.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u

    def larger(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = larger(u - v * j), larger(v - u * j)
        return above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(24):
        third = (high - low) / 3
        rising = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2


def _likely(similarity: float):
    least = similarity - 5 * np.sqrt(similarity * (1 - similarity) / REGISTERS)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                        for c in ("sketch_a", "sketch_b"))
                found = estimate_similarity(a, b, *(batch.column(c).to_numpy().astype(float)
                                                    for c in ("size_a", "size_b")))
                yield batch.select(["a", "b"]).filter(pa.array(found >= least))
    return keep


def _confirm(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return keep


def _confirmed_links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that the estimate lets through and whose full sets overlap enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                       F.col("sketch").alias(f"sketch_{side}")), side)
    likely = stored(pairs.mapInArrow(_likely(percent / 100), "a long, b long"), "likely-pairs")
    involved = stored(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct(), "candidates")
    texts = stored(by_id(texts, involved, "left_semi"), "candidate-texts")
    for side in ("a", "b"):
        likely = likely.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return stored(likely.mapInArrow(_confirm(percent), "a long, b long"), "links")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = [found.tobytes() for found in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shingles, pa.binary())], ["doc_id", "shingles"])


def _links_in_blocks(apart: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between documents outside a main group and all documents that met it in a bucket.

    Both sides are dealt into blocks, and each pair of blocks is compared as a
    whole, so no pair becomes a row and no task gets a whole group.
    """
    involved = stored(apart.select("doc_id").distinct(), "apart-ids")
    sets = stored(by_id(texts, involved, "left_semi").mapInArrow(_shingle_rows, "doc_id long, shingles binary"), "shingles")
    blocks = apart.groupBy("main").agg(F.ceil(F.count_if("outside") / BLOCK_DOCUMENTS).alias("outer"),
                                       F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("all"))
    dealt = apart.join(blocks, "main")
    place = F.xxhash64("doc_id")
    left = dealt.where("outside").select("main", "doc_id", F.lit(True).alias("is_left"), F.pmod(place, "outer").alias("x"),
                                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("all") - 1)).alias("y"))
    right = dealt.select("main", "doc_id", F.lit(False).alias("is_left"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer") - 1)).alias("x"),
                         F.pmod(place, "all").alias("y"))
    return stored(left.unionByName(right).join(sets, "doc_id").groupBy("main", "x", "y")
                  .applyInArrow(_compare_blocks(percent), "a long, b long"), "links-in-blocks")


def _compare_blocks(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        is_left = table.column("is_left").to_numpy()
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(found, np.uint64) for found in table.column("shingles").to_pylist()]
        order = np.argsort(~is_left, kind="stable")
        ids, sets, cut = ids[order], [sets[i] for i in order], int(is_left.sum())
        linked = _linked(sets[:cut], sets[cut:], percent) & (ids[:cut, None] != ids[cut:])
        # Both sides take the smallest id they reach within the block: one link per document says the same.
        x, y = np.nonzero(linked)
        label = ids.copy()
        while True:
            smaller = label.copy()
            np.minimum.at(smaller, x, label[cut + y])
            np.minimum.at(smaller, cut + y, smaller[x])
            if (smaller == label).all():
                break
            label = smaller
        joined = label != ids
        return pa.table({"a": label[joined], "b": ids[joined]})
    return compare


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of both sides overlap enough, from counts of shared shingles in blocks of columns."""
    sizes = [np.array([len(found) for found in side]) for side in (left, right)]
    columns, number = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    split = sizes[0].sum()
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(columns), 8192):
        sides = []
        for row, column, n in zip(rows, (number[:split], number[split:]), sizes):
            here = (column >= first) & (column < first + 8192)
            table = np.zeros((len(n), 8192), np.float32)
            table[row[here], column[here] - first] = 1
            sides.append(table)
        shared += sides[0] @ sides[1].T
    return 100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared)


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``(doc_id, n_shingles,
    component_id, kept)``: the set's size, the smallest id reachable over
    links, and whether the document is that one.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, fingerprint binary, sketch binary"),
                      "sketches")
    known = sketches.where("doc_id IS NOT NULL AND fingerprint IS NOT NULL")
    sets = stored(known.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first"))
                  .select("fingerprint", "first.*"), "distinct-sets")

    bands = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.col("sketch").substr(i * BAND_REGISTERS * 2 + 1, F.lit(BAND_REGISTERS * 2)))))
    members = sets.select("doc_id", bands.alias("band", "bucket")).drop("band")
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    members = stored(members.join(shared.where("centre < last"), "bucket").drop("last"), "buckets")

    to_centre = members.where("doc_id != centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
    links = _confirmed_links(to_centre.distinct(), sets, texts, percent)
    groups = stored(components_of_links(links, "a", "b"), "groups")

    # Without their centre, which has met every member, some buckets still hold several groups.
    placed = members.where("doc_id != centre").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    sizes = placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "group")).alias("top"), F.count(F.lit(1)).alias("groups"))
    apart = stored(placed.join(largest.where("groups > 1").select("bucket", F.col("top.group").alias("main")), "bucket")
                   .select("main", "doc_id", (F.col("group") != F.col("main")).alias("outside"))
                   .groupBy("main", "doc_id").agg(F.max("outside").alias("outside")), "still-apart")
    more = _links_in_blocks(apart, texts, percent)

    merged = components_of_links(more.union(groups.select(F.col("component").alias("a"), F.col("node").alias("b"))),
                                 "a", "b")
    first = sets.join(merged.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (sketches.join(first, "fingerprint", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without the documents that repeat another: one of each group stays, the smallest id."""
    repeats = stored(near_duplicate_groups(docs, percent).where("NOT kept").select("doc_id"), "repeats")
    return by_id(docs, repeats, "left_anti").select(docs.columns)
