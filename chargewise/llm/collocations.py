"""Phrases whose words occur together more often than their parts suggest.

Texts are cut into pieces at punctuation and line ends, and phrases lie within
a piece. Only one kind of window is counted: each word with the two words that
follow it, or fewer at the end of a piece. Counts of shorter phrases need no
windows of their own, since every phrase begins the window of its first word:
they are sums over windows that start alike, which one ROLLUP computes.

Most windows are rare, and a phrase is only as frequent as its rarest part.
Before the ROLLUP, rare endings of windows are therefore blotted out, which
keeps all sums of frequent phrases exact. Windows are shuffled once, by their
first word and a share of the second, so no frequent word fills a task.

Null texts are empty, a null language is ``und``, repeated rows count again,
and other columns are ignored. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargewise.llm.store import prepare, stored
from chargewise.llm.words import find_words

MIN_COUNT = 10
# A phrase is dropped if a longer one covers this percentage of its occurrences.
COVERED_PERCENT = 50
TOP = 2000
UNKNOWN_LANGUAGE = "und"

BLANKS = b" \t"
BREAKS = b".,;:!?\n\v\f\r"
# Tasks that the windows of one first word are dealt to.
SHARES = 32

# Windows that a task counts at once.
HELD_WINDOWS = 500_000

_SCHEMA = pa.schema([("lang", pa.string()), ("words", pa.string()), ("n", pa.int64())])


def count_windows(texts: pa.Array) -> dict[str, pa.Array]:
    """Distinct windows of three ``words`` in ``texts``, joined by blanks, and their counts ``n``; missing words are empty."""
    words = find_words(texts, BLANKS + BREAKS)
    coded = words.strings().dictionary_encode()
    codes = coded.indices.to_numpy()
    is_break = np.zeros(256, np.int64)
    is_break[list(BREAKS)] = 1
    piece = np.cumsum(is_break[words.data])[words.starts] + words.text_of_word()
    missing = len(coded.dictionary)
    one, two = np.full(len(codes), missing, np.int32), np.full(len(codes), missing, np.int32)
    one[:-1] = np.where(piece[1:] == piece[:-1], codes[1:], missing)
    two[:-2] = np.where(piece[2:] == piece[:-2], codes[2:], missing)
    counted = pa.table({"first": codes, "second": one, "third": two}).group_by(
        ["first", "second", "third"], use_threads=False).aggregate([([], "count_all")])
    # Windows that start alike lie side by side, which the shuffle compresses well.
    counted = counted.take(np.argsort(counted["first"].to_numpy(), kind="stable"))
    spelled = pa.concat_arrays([coded.dictionary, pa.array([""], pa.large_string())])
    first, second, third = (counted[name].combine_chunks() for name in ("first", "second", "third"))
    return {"words": pc.binary_join_element_wise(spelled.take(first), spelled.take(second), spelled.take(third),
                                                 pa.scalar(" ", pa.large_string())).cast(pa.string()),
            "n": counted["count_all"].combine_chunks()}


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        for code, language in enumerate(languages.dictionary):
            columns = count_windows(batch.column("text").filter(pa.array(languages.indices.to_numpy() == code)))
            if len(columns["n"]):
                columns["lang"] = pa.repeat(language.cast(pa.string()), len(columns["n"]))
                yield pa.RecordBatch.from_pydict(columns, _SCHEMA)


def _sum_alike(table: pa.Table, names: list[str]) -> pa.Table:
    return table.group_by(names, use_threads=False).aggregate([("n", "sum")]).rename_columns([*names, "n"])


def blot_rare(windows: pa.Table, min_count: int) -> pa.Table:
    """``windows`` (all those of some pairs) with their words apart and the endings of rare ones empty."""
    windows = _sum_alike(windows, ["lang", "words"])
    halves = pc.split_pattern(windows["words"].combine_chunks(), " ", max_splits=1, reverse=True).flatten()
    pairs, langs = halves[::2].dictionary_encode(), windows["lang"].combine_chunks().dictionary_encode()
    _, pair = np.unique(langs.indices.to_numpy().astype(np.int64) * len(pairs.dictionary) + pairs.indices.to_numpy(),
                        return_inverse=True)
    n = windows["n"].to_numpy()
    known_pair = pa.array(np.bincount(pair, n)[pair] >= min_count)
    words = pc.split_pattern(pairs.dictionary, " ").flatten()
    return _sum_alike(pa.table({
        "lang": windows["lang"], "first": words[::2].take(pairs.indices),
        "second": pc.if_else(known_pair, words[1::2].take(pairs.indices), ""),
        "third": pc.if_else(pa.array(n >= min_count), halves[1::2], ""), "n": n}), ["lang", "first", "second", "third"])


def _blotted(min_count: int):
    """Apply :func:`blot_rare` to windows that arrive sorted by their pair's ``place``."""
    def blotted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, limit = [], 0, HELD_WINDOWS
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= limit:
                table = pa.Table.from_batches(held)
                whole = int(np.searchsorted(table["place"].to_numpy(), table["place"][-1].as_py()))
                if whole:
                    yield from blot_rare(table[:whole], min_count).to_batches()
                # Windows of a pair that goes on are summed, so that no more than its distinct ones are held.
                rest = _sum_alike(table[whole:], ["place", "lang", "words"])
                held, rows = rest.select(table.column_names).to_batches(), len(rest)
                limit = max(HELD_WINDOWS, 2 * rows)
        if rows:
            yield from blot_rare(pa.Table.from_batches(held), min_count).to_batches()
    return blotted


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """All phrases of one to three words with at least ``min_count`` occurrences, and each language's words.

    Returns ``lang``, ``words`` (an array, empty for the language's total) and ``f``.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    first, pair = (F.hash("lang", F.substring_index("words", " ", k)) for k in (1, 2))
    dealt = texts.mapInArrow(_windows, "lang string, words string, n long").repartition(first, F.pmod(pair, F.lit(SHARES)))
    place = F.shiftleft(first.cast("long"), 32) + pair.cast("long")
    blotted = dealt.select(place.alias("place"), "lang", "words", "n").sortWithinPartitions("place").mapInArrow(
        _blotted(min_count), "lang string, first string, second string, third string, n long")
    sums = blotted.rollup("lang", "first", "second", "third").agg(F.sum("n").alias("f"))
    spelled = F.array_compact(F.array("first", "second", "third"))
    # A phrase that ends in a missing or blotted word stands for its shorter form, which has a row of its own.
    return (sums.where("lang IS NOT NULL").select("lang", spelled.alias("words"), "f")
            .where(~F.array_contains("words", "") & ((F.size("words") == 0) | (F.col("f") >= min_count))))


def score_phrases(phrases: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Phrases of two and three words with the score of their weakest cut.

    ``phrases`` comes from :func:`frequent_phrases`. The score compares the
    phrase's count ``a`` with the counts ``l`` and ``r`` of the two parts of a
    cut: a million times ``a * a / (l * r)``, rounded down. Phrases that mostly
    occur inside a longer one are left out.
    """
    joined = F.array_join("words", " ")
    candidates = phrases.where(F.size("words") >= 2).select("lang", "words", joined.alias("phrase"), F.col("f").alias("a"))
    counts = phrases.where(F.size("words") >= 1).select("lang", joined.alias("part"), "f")
    # Each candidate asks for the counts of its parts by name: for each cut the left and the right one.
    cuts = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    sides = candidates.select("lang", "phrase", "a", "words", cuts).select(
        "lang", "phrase", "a", "k", F.explode(F.create_map(
            F.lit("l"), F.array_join(F.slice("words", F.lit(1), F.col("k")), " "),
            F.lit("r"), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " "))).alias("side", "part"))
    found = sides.join(counts, ["lang", "part"]).groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == "l", F.col("f"))).alias("l"), F.max(F.when(F.col("side") == "r", F.col("f"))).alias("r"))
    a, l, r = (f"CAST({name} AS DECIMAL(19,0))" for name in "alr")
    scored = found.withColumn("score", F.expr(f"(CAST(1000000 AS DECIMAL(7,0)) * ({a} * {a})) div ({l} * {r})"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2))).alias("inner")
    longer = candidates.where(F.size("words") == 3).select("lang", inner, F.col("a").alias("f")).groupBy(
        "lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("f").alias("longer"))
    covered = 100 * F.coalesce("longer", F.lit(0)) >= covered_percent * F.col("a")
    return weakest.join(longer, ["lang", "phrase"], "left").where(~covered).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language, by score: ``lang, rank, phrase, a, l, r, n, score``."""
    prepare(docs.sparkSession)
    phrases = stored(frequent_phrases(docs), "phrases")
    totals = phrases.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(phrases).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                              "score")
