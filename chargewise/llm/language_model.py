"""Scoring texts with a bigram language model kept in Elias-Fano coded levels.

The model is a trie of two levels. The first holds the hashes of all words of
the training texts with their counts; a word's number is its place there. The
second holds every pair of neighbouring words: the successors of a word lie
together, a monotone list of pointers says where they begin, and each pair has
its smoothed log probability in 16 bits. Both levels are written in shards of
bounded size, which scoring tasks map into memory and share.

Smoothing takes a discount off every pair count and gives it to the single-word
model, in proportion to how many different words follow a word. So the
probabilities of all words after a context add up to one, unseen words
included.

Words are runs of characters between ASCII white space, with A-Z lower-cased;
every text ends with an end token, which is also the context of its first
word. A null or empty text has just that token. Repeated rows count and score
like any others. Without training texts all tokens are unseen.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.files import open_filesystem, qualified
from chargewise.llm.elias_fano import SortedNumbers
from chargewise.llm.store import prepare
from chargewise.llm.words import find_words
from chargewise.session import fresh_dir

DISCOUNT = 0.75
ADDED = 0.1
SHARD_TOKENS = 4_000_000
# Steps of a stored log probability in one unit of log10.
STEPS = 4096
END = np.uint64(1)

_FILES = "first long, file string, layout string, size long, tokens long"


def token_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit code for each token, the end tokens included, and where each text's tokens begin."""
    words = find_words(texts)
    codes = np.insert(words.hashes() >> np.uint64(1), words.bounds[1:], END)
    return codes, words.bounds[:-1] + np.arange(len(texts))


def _save(folder: str, arrays: dict[str, np.ndarray]) -> tuple[str, str]:
    """Write arrays one after the other into a new file; its name and layout."""
    filesystem, base = open_filesystem(folder)
    filesystem.create_dir(base, recursive=True)
    name, layout, at = f"{uuid.uuid4().hex}.level", {}, 0
    with filesystem.open_output_stream(f"{base}/{name}") as out:
        for key, array in arrays.items():
            data = np.ascontiguousarray(array).tobytes()
            data += bytes(-len(data) % 64)
            layout[key] = (array.dtype.str, len(array), at)
            out.write(data)
            at += len(data)
    return name, json.dumps(layout)


def _load(folder: str, name: str, layout: str) -> dict[str, np.ndarray]:
    """The arrays of a file as views of its mapped bytes."""
    filesystem, base = open_filesystem(folder)
    data = filesystem.open_input_file(f"{base}/{name}").read_buffer()
    return {key: np.frombuffer(data, dtype, size, at) for key, (dtype, size, at) in json.loads(layout).items()}


def _coded(prefix: str, numbers: SortedNumbers) -> dict[str, np.ndarray]:
    shape = {f"{prefix}shape": np.array([numbers.count, numbers.width])}
    return shape | {prefix + key: array for key, array in numbers.arrays().items()}


def _decoded(prefix: str, arrays: dict[str, np.ndarray]) -> SortedNumbers:
    count, width = arrays[f"{prefix}shape"].tolist()
    return SortedNumbers(count, width, *(arrays[prefix + key] for key in ("low", "high", "zeros")))


class Vocabulary:
    """The first level: numbers and counts of all training words."""

    def __init__(self, folder: str, files: list[tuple]):
        self.firsts = np.array([f[0] for f in files], np.uint64)
        arrays = [_load(folder, f[1], f[2]) for f in files]
        self.words = [_decoded("word_", a) for a in arrays]
        self.counts = [a["counts"] for a in arrays]
        self.before = np.cumsum([0, *(f[3] for f in files)])
        self.size, self.tokens = int(self.before[-1]), sum(f[4] for f in files)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """The number of each word (``codes`` sorted), -1 for unseen ones."""
        found = np.full(len(codes), -1, np.int64)
        cuts = [0, *np.searchsorted(codes, self.firsts[1:]).tolist(), len(codes)]
        for k, words in enumerate(self.words):
            part = words.find(codes[cuts[k]:cuts[k + 1]])
            found[cuts[k]:cuts[k + 1]] = np.where(part >= 0, part + self.before[k], -1)
        return found

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """How often words occur in training; 0 for -1. ``numbers`` may come in any order."""
        counts = np.zeros(len(numbers), np.int64)
        shard = np.searchsorted(self.before, numbers, "right") - 1
        for k in np.unique(shard[numbers >= 0]):
            mine = np.flatnonzero(shard == k)
            counts[mine] = self.counts[k][numbers[mine] - self.before[k]]
        return counts

    def log_chance(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the single-word probabilities of words with these counts."""
        return np.log10((counts + ADDED) / (self.tokens + ADDED * (self.size + 1)))

    def tokens_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's number and the number before it, and where each text begins."""
        codes, starts = token_codes(texts)
        distinct, which = np.unique(codes, return_inverse=True)
        numbers = self.numbers(distinct)
        tokens = numbers[which]
        before = np.concatenate([[0], tokens[:-1]])
        before[starts] = numbers[np.searchsorted(distinct, END)]
        return tokens, before, starts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, counts = np.unique(token_codes(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts)], ["word", "n"])


def _write_words(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("word").to_numpy(), b.column("n").to_numpy()) for b in batches if b.num_rows]
        if parts:
            words, counts = (np.concatenate(column) for column in zip(*parts))
            level = _coded("word_", SortedNumbers.build(words.astype(np.uint64)))
            smallest = np.min_scalar_type(int(counts.max()))
            yield _row(words[0], *_save(folder, level | {"counts": counts.astype(smallest)}), len(words), counts.sum())
    return write


def _row(first: int, name: str, layout: str, size: int, tokens: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([int(first)]), pa.array([name]), pa.array([layout]), pa.array([int(size)]),
                                       pa.array([int(tokens)])], ["first", "file", "layout", "size", "tokens"])


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def _count_pairs(folder: str, words: list[tuple], shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _opened(folder, words)
        keys, counts, held = [], [], 0

        def packed() -> pa.RecordBatch:
            merged, sums = _merge(keys, counts)
            cuts = np.searchsorted(merged, np.array(_shard_starts(vocabulary.size, shards), np.uint64) * np.uint64(vocabulary.size))
            filled = np.flatnonzero(np.diff(cuts))
            return pa.RecordBatch.from_arrays(
                [pa.array(filled), pa.array([merged[cuts[k]:cuts[k + 1]].tobytes() for k in filled], pa.binary()),
                 pa.array([sums[cuts[k]:cuts[k + 1]].astype(np.uint32).tobytes() for k in filled], pa.binary())],
                ["shard", "pairs", "counts"])

        for batch in batches:
            if batch.num_rows:
                tokens, before, _ = vocabulary.tokens_of(batch.column("text"))
                found = np.unique(before.astype(np.uint64) * np.uint64(vocabulary.size) + tokens.astype(np.uint64),
                                  return_counts=True)
                keys.append(found[0])
                counts.append(found[1])
                held += len(found[0])
                if held >= SHARD_TOKENS:
                    yield packed()
                    keys, counts, held = [], [], 0
        if keys:
            yield packed()
    return count


def _shard_starts(words: int, shards: int) -> list[int]:
    """The first context of every shard, and the end of the last."""
    return [k * words // shards for k in range(shards + 1)]


def _write_pairs(folder: str, words: list[tuple], shards: int):
    def write(table: pa.Table) -> pa.Table:
        vocabulary = _opened(folder, words)
        shard = table.column("shard")[0].as_py()
        keys, counts = _merge([np.frombuffer(b, np.uint64) for b in table.column("pairs").to_pylist()],
                              [np.frombuffer(b, np.uint32).astype(np.int64) for b in table.column("counts").to_pylist()])
        first, end = _shard_starts(vocabulary.size, shards)[shard:shard + 2]
        context, word = ((x).astype(np.int64) for x in np.divmod(keys, np.uint64(vocabulary.size)))
        pointers = np.searchsorted(context, np.arange(first, end + 1))
        followers = np.diff(pointers)[context - first]
        seen = vocabulary.count(np.arange(first, end))[context - first]
        lower = 10 ** vocabulary.log_chance(vocabulary.count(word))
        chance = (counts - DISCOUNT + DISCOUNT * followers * lower) / seen
        codes = np.round(-np.log10(chance) * STEPS).clip(0, 65535).astype(np.uint16)
        level = (_coded("pair_", SortedNumbers.build(keys - np.uint64(first * vocabulary.size)))
                 | _coded("pointer_", SortedNumbers.build(pointers.astype(np.uint64))) | {"codes": codes})
        return pa.Table.from_batches([_row(first, *_save(folder, level), len(keys), counts.sum())])
    return write


_OPEN: dict[str, Vocabulary] = {}


def _opened(folder: str, words: list[tuple]) -> Vocabulary:
    """The worker's mapped vocabulary; it stays open for later tasks."""
    if folder not in _OPEN:
        _OPEN.clear()
        _OPEN[folder] = Vocabulary(folder, words)
    return _OPEN[folder]


class Pairs:
    """One mapped shard of the second level."""

    def __init__(self, folder: str, file: tuple):
        arrays = _load(folder, file[1], file[2])
        self.pairs, self.pointers, self.codes = _decoded("pair_", arrays), _decoded("pointer_", arrays), arrays["codes"]

    def log_chance(self, keys: np.ndarray) -> np.ndarray:
        """Stored log10 probabilities of pairs (sorted keys relative to the shard), NaN for unseen ones."""
        at = self.pairs.find(keys)
        return np.where(at >= 0, self.codes[np.maximum(at, 0)] / -STEPS, np.nan)

    def followers(self, contexts: np.ndarray) -> np.ndarray:
        """How many different words follow each context (sorted, relative to the shard)."""
        return (self.pointers.get(contexts + 1) - self.pointers.get(contexts)).astype(np.int64)


def _score(folder: str, words: list[tuple], pairs: list[tuple]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _opened(folder, words)
        shards = [Pairs(folder, file) for file in pairs]
        firsts = np.array([file[0] for file in pairs][1:] + [vocabulary.size], np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens, before, starts = vocabulary.tokens_of(batch.column("text"))
            counts = vocabulary.count(tokens)
            base = vocabulary.log_chance(counts)
            chance = base.copy()
            known = np.flatnonzero(before >= 0)
            # Unseen words get the last, spare number of their context: it is never found.
            size = np.uint64(vocabulary.size)
            keys, which = np.unique(before[known].astype(np.uint64) * (size + np.uint64(1))
                                    + np.where(tokens[known] >= 0, tokens[known], vocabulary.size).astype(np.uint64),
                                    return_inverse=True)
            context, word = (x.astype(np.int64) for x in np.divmod(keys, size + np.uint64(1)))
            found, backing = np.full(len(keys), np.nan), np.zeros(len(keys))
            cuts = [0, *np.searchsorted(context, firsts).tolist()]
            for shard, file, a, b in zip(shards, pairs, cuts, cuts[1:]):
                if a < b:
                    near = context[a:b] - file[0]
                    real = word[a:b] < vocabulary.size
                    part = np.full(b - a, np.nan)
                    part[real] = shard.log_chance(near[real].astype(np.uint64) * size + word[a:b][real].astype(np.uint64))
                    found[a:b] = part
                    missed = np.flatnonzero(np.isnan(part))
                    contexts, again = np.unique(near[missed], return_inverse=True)
                    weight = np.log10(DISCOUNT * shard.followers(contexts) / vocabulary.count(contexts + file[0]))
                    backing[a + missed] = weight[again]
            chance[known] = np.where(np.isnan(found)[which], backing[which] + base[known], found[which])
            sizes = np.diff(np.append(starts, len(tokens)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                 pa.array(np.full(len(sizes), vocabulary.tokens)), pa.array(np.add.reduceat(base, starts)),
                 pa.array(np.add.reduceat(chance, starts))],
                ["row", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return score


class LanguageModel:
    """A fitted model: the folder of its levels and the files they consist of."""

    def __init__(self, folder: str, words: list[tuple], pairs: list[tuple]):
        self.folder, self.words, self.pairs = folder, words, pairs

    @classmethod
    def fit(cls, docs: DataFrame, path: str) -> LanguageModel:
        """Count words and pairs of all ``docs`` (``text``) and write the levels below ``path``."""
        spark = docs.sparkSession
        prepare(spark)
        folder, texts = qualified(spark, f"{path}/levels"), docs.select("text")
        counts = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        counts.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(
            _write_words(folder), _FILES).write.parquet(f"{path}/words")
        # One row per shard; shards hold millions of words or pairs each.
        words = [tuple(r) for r in spark.read.parquet(f"{path}/words").orderBy("first").collect()]
        shards = min(sum(f[4] for f in words) // SHARD_TOKENS + 1, max(sum(f[3] for f in words), 1))
        packed = texts.mapInArrow(_count_pairs(folder, words, shards), "shard long, pairs binary, counts binary")
        packed.groupBy("shard").applyInArrow(_write_pairs(folder, words, shards), _FILES).write.parquet(f"{path}/pairs")
        return cls(folder, words, [tuple(r) for r in spark.read.parquet(f"{path}/pairs").orderBy("first").collect()])

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """log10 probabilities of each ``text``.

        Returns ``row`` (a struct of the columns in ``keep``), ``n_tokens``, ``n_known`` (tokens
        seen in training), ``train_tokens``, ``base_score`` (single words only) and ``score``.
        """
        prepare(docs.sparkSession)
        asked = docs.select(F.struct(*keep).alias("row"), "text")
        kind = asked.schema["row"].dataType.simpleString()
        return asked.mapInArrow(_score(self.folder, self.words, self.pairs),
                                f"row {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(docs: DataFrame) -> DataFrame:
    """Fit a model on nine tenths of ``docs`` (by a checksum of their ids) and score them all.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    marked = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = LanguageModel.fit(marked.where("NOT held_out"), fresh_dir(docs.sparkSession, "language-model"))
    return model.score(marked, ["doc_id", "held_out"]).select("row.*", "n_tokens", "n_known", "train_tokens",
                                                              "base_score", "score")
