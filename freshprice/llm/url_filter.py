"""URL filtering: host and path rules decide what they cover, boosted trees the rest."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshprice.llm.tables import small_side
from freshprice.session import materialize

ALLOW, BLOCK = "allow", "block"
# The trees learn from up to so many labelled URLs of each verdict.
MOST_LABELLED = 20_000
TREES = 20
DEPTH = 4

FEATURES = (
    "url_length", "host_length", "host_labels", "depth", "digit_ratio", "hyphens", "entropy",
    "parameters", "suffix_blocked",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null URL or one without ``://``."""
    text = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def match_rules(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule such as ``("example.com/en/", "block")`` fits its host and all subdomains, if the path
    starts with the rule's.  Of two equally long rules the first counts.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(reversed(list(rules)), key=lambda r: len(r[0])):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character by the text's own character frequencies."""

    def of(letters: Column) -> Column:
        def part(letter: Column) -> Column:
            share = F.size(F.filter(letters, lambda x: x == letter)) / F.size(letters)
            return -share * F.log2(share)

        return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, x: total + part(x))

    return F.when(text == "", 0.0).otherwise(F.transform(F.array(F.split(text, "")), of)[0])


def lexical(urls: DataFrame) -> DataFrame:
    """Adds the features that can be read from ``url``, ``host`` and ``path`` alone."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    query = F.when(url.contains("?"), F.regexp_extract(url, r"\?([^#]*)", 1)).otherwise("")
    return urls.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / length).alias("digit_ratio"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        _entropy(url).alias("entropy"),
        F.size(F.filter(F.split(query, "&"), lambda x: x != "")).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def _with_suffix_share(judged: DataFrame) -> DataFrame:
    """Adds ``suffix_blocked``: which share of the labelled URLs with the same suffix is blocked.

    Where a suffix has labels of one kind only, these tell what its rules are about and not what its
    other URLs are like, so it gets the mean of the suffixes that have both.
    """
    counts = judged.groupBy(F.col("suffix").alias("of")).agg(F.count("label").alias("n"), F.sum("label").alias("blocked"))
    counts = materialize(counts)
    both = counts.where("blocked > 0 and blocked < n")
    usual = F.lit(both.agg(F.sum("blocked") / F.sum("n")).first()[0] or 0.5)
    share = F.when(F.col("blocked").between(1, F.col("n") - 1), F.col("blocked") / F.col("n")).otherwise(usual)
    shares = counts.select("of", share.alias("suffix_blocked"))
    return judged.join(small_side(shares), F.col("suffix") == F.col("of")).drop("of")


def _score(judged: DataFrame) -> DataFrame:
    """Adds ``block_score``, learned from the rows with a ``label``; null if they lack a verdict."""
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_with_suffix_share(judged))
    samples = []
    for label in (0.0, 1.0):
        own = ready.where(F.col("label") == label).select("features", "label", F.xxhash64("page_id").alias("draw"))
        samples.append(own.orderBy("draw").limit(MOST_LABELLED).drop("draw"))
    training = materialize(samples[0].union(samples[1]))
    sizes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ready.withColumn("block_score", F.lit(None).cast("double"))
    training = training.withColumn("weight", F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0]))
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, weightCol="weight", seed=1)
    return learner.fit(training).transform(ready).withColumn("block_score", vector_to_array("probability")[1])


def _labelled(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Host, path and features of every URL, with the rule found and its verdict as ``label`` (1: block)."""
    host, path = split_url(F.col("url"))
    urls = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"))
    urls = urls.select("page_id", "url", host.alias("host"), path.alias("path"))
    found = lexical(urls.withColumn("found", match_rules(F.col("host"), F.col("path"), rules))).drop("url")
    blocked = F.when(F.col("found.verdict") == BLOCK, 1.0).when(F.col("found.verdict") == ALLOW, 0.0)
    return materialize(found.withColumn("label", blocked))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Verdict on every URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score``.

    URLs that a rule covers are the labelled ones: their verdict is the rule's, and gradient-boosted
    trees learn from up to ``MOST_LABELLED`` of each verdict what blocked URLs look like.  The trees
    see lengths, depth, digits, entropy and parameters, and the share of labelled URLs with the same
    last host label that are blocked, where some are and some aren't.  Both verdicts weigh the same
    in total.  Where no rule fits, a ``block_score`` (the trees' probability) of 0.5 or more blocks.

    Without labelled URLs of both verdicts there is nothing to learn, and what no rule covers is
    allowed with a null score.  Null and malformed URLs have empty hosts and paths and are judged by
    the trees.  Repeated rows are all returned; only ``page_id`` and ``url`` are read.
    """
    own = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("found.verdict", own).alias("verdict")
    return _score(_labelled(pages, rules)).select("page_id", "host", "path", "found.rule", verdict, "block_score")


def accuracy_without(pages: DataFrame, rules: Sequence[tuple[str, str]], rule: str) -> DataFrame:
    """How the trees judge the URLs of ``rule`` when they learn from the other rules alone.

    One row: ``n_urls`` that the rule covers, and the share ``right`` of them that get its verdict; null
    without such URLs or if the other rules all have the same verdict.
    """
    labelled = _labelled(pages, rules)
    held_out = F.coalesce(F.col("found.rule") == rule, F.lit(False))
    scored = _score(labelled.withColumn("label", F.when(~held_out, F.col("label")))).where(held_out)
    agrees = (F.col("block_score") >= 0.5) == (F.col("found.verdict") == BLOCK)
    return scored.agg(F.count("*").alias("n_urls"), F.avg(agrees.cast("int")).alias("right"))
