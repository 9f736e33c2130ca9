"""Quality rules for documents and for the hosts they come from.

Each document is measured and fails outright when it has too few words or
repeats itself too much. Further rules are too weak to reject one document,
but a host whose documents nearly all break some rule is rejected as a whole.
A host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to them, so a host with a handful of bad documents isn't judged
on these alone.

Words are runs of characters between ASCII white space. Null and empty texts
have none and fail. Documents without a host are judged alone. Repeated rows
are measured and counted like any others. Everything here is a column
expression; repeats are found within a row by sorting hashes of its windows,
so texts are neither exploded nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.llm.store import prepare, stored

WINDOW = 8
MIN_WORDS = 20
MAX_HOST_FAILURE_RATE = 0.9

# A document that breaks one of these is rejected.
DOCUMENT_RULES = {
    "few_words": f"n_words < {MIN_WORDS}",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
}
# Breaking one of these only counts against the host.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines >= 3",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SPACE = r"[\x20\x09-\x0D]"


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Count words, symbols and repeats of each ``text``.

    Returns ``row`` (a struct of the columns in ``keep``), ``host`` and the
    measures, all long.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.select(F.struct(*keep).alias("row"), F.col("source").alias("host"),
                     F.array_remove(F.split(text, _SPACE + "+"), "").alias("words"), lines.alias("lines"),
                     F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"))
    # Codes of two neighbouring words, of four, and below of eight.
    df = df.select("row", "host", "n_symbols", F.size("words").alias("n_words"),
                   F.length(F.array_join("words", "")).alias("word_chars"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                   F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))).alias("twos"))
    df = df.withColumn("fours", F.transform("twos", lambda two, i: F.xxhash64(two, F.get("twos", i + 2)))).drop("twos")
    # A window found again brings five runs of four words found before. Only texts with as many go on;
    # their windows are sorted so that equal ones are neighbours.
    repeats = (F.col("n_words") >= WINDOW) & (F.size("fours") - F.size(F.array_distinct("fours")) >= WINDOW - 3)
    windows = F.transform(F.slice("fours", F.lit(1), F.col("n_words") - WINDOW + 1), lambda four, at: F.struct(
        F.xxhash64(four, F.get("fours", at + 4)).alias("code"), at.alias("at")))
    df = df.withColumn("sorted", F.when(repeats, F.sort_array(windows))).drop("fours")
    df = df.withColumn("found", F.sort_array(F.filter(F.transform("sorted", _place_if_repeated), F.isnotnull)))
    df = df.drop("sorted").withColumn("n_repeat_words", F.coalesce(F.aggregate(
        F.transform("found", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("found", k + 1), at + WINDOW) - at)),
        F.lit(0), lambda total, n: total + n), F.lit(0)))
    return df.select("row", "host", *(F.col(name).cast("long").alias(name) for name in MEASURES))


def _place_if_repeated(window: Column, k: Column) -> Column:
    before, after = F.get("sorted", k - 1), F.get("sorted", k + 1)
    same = F.coalesce(before["code"] == window["code"], F.lit(False)) | F.coalesce(
        after["code"] == window["code"], F.lit(False))
    return F.when(same, window["at"])


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether the host is rejected.

    The prior's mean is the overall rate. Its strength comes from how much more
    hosts differ than chance alone explains: alike hosts pull together strongly.
    """
    broken = F.expr(" OR ".join(f"({rule})" for rule in [*DOCUMENT_RULES.values(), *HOST_RULES.values()]))
    hosts = stored(measured.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(broken.cast("long")).alias("failures")), "hosts")
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failures").alias("failures"),
                      F.count(F.lit(1)).alias("hosts")).first()
    n = total["n"] or 1
    mean = min(max((total["failures"] or 0) / n, 1 / (n + 2)), 1 - 1 / (n + 2))
    spread = hosts.agg(F.sum(F.col("documents") * F.pow(F.col("failures") / F.col("documents") - mean, F.lit(2)))
                       ).first()[0] or 0.0
    chance = mean * (1 - mean)
    variance = (spread - chance * (total["hosts"] - 1)) / n
    strength = min(max(chance / variance - 1, 1.0), float(n)) if variance > 0 else float(n)
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.select("host", "documents", "failures", rate.alias("failure_rate"), (rate > max_rate).alias("rejected"))


def judge_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Measure ``docs`` (``text`` and ``source``) and join each host's verdict back to its documents.

    Returns ``row`` (a struct of ``keep``), the measures, ``base_failed`` for a
    document that breaks a document rule, and ``kept``.
    """
    prepare(docs.sparkSession)
    measured = stored(measure(docs, keep), "measured")
    rejected = host_verdicts(measured).select("host", "rejected")
    base_failed = F.expr(" OR ".join(f"({rule})" for rule in DOCUMENT_RULES.values()))
    return (measured.join(rejected, "host", "left")
            .select("row", *MEASURES, base_failed.alias("base_failed"),
                    (~base_failed & ~F.coalesce("rejected", F.lit(False))).alias("kept")))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that fail the rules or come from a rejected host."""
    return judge_documents(docs, docs.columns).where("kept").select("row.*")
