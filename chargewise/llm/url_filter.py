"""Allowing and blocking URLs by rules, and by boosted trees where no rule fits.

A rule names a host and the start of a path, such as ``example.com/en/``. It
fits that host and its subdomains; of several fitting rules the longest wins.

For all other URLs, gradient boosted trees predict whether the page behind the
URL is worth fetching. Pages already fetched are the labelled examples: a page
is bad if its visible text breaks the quality rules for documents. The trees
see the shape of a URL (length, depth, digits, entropy, parameters) and how
often pages under its host's suffix are bad.

Pages are divided by a hash of their URL. Suffix statistics come from four
tenths and the trees from four others, so a suffix's rate never contains the
examples it helps to explain. The last two tenths are held out: comparing their
``bad_page`` with ``block_probability`` measures the error. At most
``MAX_EXAMPLES`` pages, picked by hash, train the trees; the statistics and the
verdicts cover all rows. Without both good and bad examples, URLs without a
rule are allowed. Null URLs and those without ``://`` have an empty host and
path, fit no rule and are judged like others. Pages without ``html`` are judged
but are no examples. Repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.llm import host_rules, urls
from chargewise.llm.store import prepare, stored

ALLOW, BLOCK = "allow", "block"
# Tenths of the pages that suffix statistics and trees learn from; the others are held out.
STATISTICS_TENTHS, TREE_TENTHS = (0, 1, 2, 3), (4, 5, 6, 7)
MAX_EXAMPLES = 100_000
TREES = 20
TREE_DEPTH = 4
# Examples that the overall rate counts for in a suffix's rate.
PRIOR_EXAMPLES = 20

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_length", "host_labels", "hyphens",
            "suffix_rate", "suffix_share"]


def _count(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(characters))


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit("/" + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _shape(pages: DataFrame) -> DataFrame:
    """Lexical features of each URL."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.transform(F.filter(letters, lambda c: c != ""), share), F.lit(0.0),
                          lambda total, p: total - p * F.log2(p))
    return (pages.withColumn("suffix", F.substring_index("host", ".", -3))
            .withColumn("length", F.length(url)).withColumn("depth", _count(F.col("path"), "/[^/]"))
            .withColumn("digit_ratio", _count(url, "[0-9]") / size).withColumn("entropy", entropy)
            .withColumn("parameters", _count(urls.rest("url"), "[?&][^=&#]+="))
            .withColumn("host_length", F.length("host")).withColumn("host_labels", F.size(F.split("host", r"\.")))
            .withColumn("hyphens", _count(F.col("host"), "-")))


def visible_text(html: str) -> Column:
    """A page's text without scripts, styles and tags."""
    without_code = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    return F.regexp_replace(without_code, "<[^>]*>", " ")


def _suffix_rates(examples: DataFrame) -> tuple[DataFrame, float]:
    """How often pages of each suffix are bad, pulled towards the overall rate, and its share of the pages."""
    counts = examples.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad"))
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    n = total["n"] or 1
    mean = (total["bad"] or 0) / n
    rate = (F.col("bad") + mean * PRIOR_EXAMPLES) / (F.col("n") + PRIOR_EXAMPLES)
    return counts.select("suffix", rate.alias("suffix_rate"), (F.col("n") / n).alias("suffix_share")), mean


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``(page_id, host, path, rule, verdict, block_probability, bad_page,
    held_out)``. The probability is null where no trees could be trained.
    """
    prepare(pages.sparkSession)
    parts = pages.select("page_id", "url", urls.host("url").alias("host"), urls.path("url").alias("path"),
                         visible_text("html").alias("text"), F.lit(None).cast("string").alias("source"))
    bad = F.expr(" OR ".join(f"({rule})" for rule in host_rules.DOCUMENT_RULES.values()))
    known = F.col("text").isNotNull().alias("known")
    measured = host_rules.measure(parts.withColumn("known", known), ["page_id", "url", "host", "path", "known"])
    labelled = measured.select("row.*", F.when(F.col("row.known"), bad.cast("double")).alias("label"))
    shaped = stored(_shape(labelled.withColumn("rule", fitting_rule(rules)))
                    .withColumn("tenth", F.pmod(F.xxhash64("url"), F.lit(10))), "url-shapes")
    by_rule = F.when(F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == BLOCK]), BLOCK).when(
        F.col("rule").isNotNull(), ALLOW)

    def result(judged: DataFrame, chance: Column) -> DataFrame:
        return judged.select("page_id", "host", "path", "rule",
                             F.coalesce(by_rule, F.when(chance >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
                             chance.alias("block_probability"), (F.col("label") == 1).alias("bad_page"),
                             (~F.col("tenth").isin(*STATISTICS_TENTHS, *TREE_TENTHS)).alias("held_out"))

    examples = shaped.where("label IS NOT NULL")
    rates, mean = _suffix_rates(examples.where(F.col("tenth").isin(*STATISTICS_TENTHS)))
    featured = shaped.join(rates, "suffix", "left").fillna({"suffix_rate": mean, "suffix_share": 0.0})
    of_trees = featured.where(F.col("label").isNotNull() & F.col("tenth").isin(*TREE_TENTHS))
    kinds = {r["label"]: r["count"] for r in of_trees.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return result(shaped, F.lit(None).cast("double"))

    every = -(-sum(kinds.values()) // MAX_EXAMPLES)
    chosen = of_trees.where(F.pmod(F.xxhash64("url", F.lit("example")), F.lit(every)) == 0)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=1, stepSize=0.2)
    model = trees.fit(assembler.transform(chosen).select("features", "label"))
    return result(model.transform(assembler.transform(featured)), vector_to_array("probability")[1])
