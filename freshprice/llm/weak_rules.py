"""Quality filtering by weak supervision: rules vote, and their estimated accuracies weigh the votes."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshprice.llm.text import SPACES
from freshprice.session import materialize

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
# Distinct words are counted in stretches of so many words, as their share falls in longer ones.
STRETCH = 500


def _with(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES + "+"), "")


def _repeated_words(words: Column) -> Column:
    """Number of words within windows of three words that occur twice or more in the array."""

    def starts(windows: Column) -> Column:
        """First positions of the windows whose neighbour in hash order is the same."""

        def twice(x: Column, i: Column) -> Column:
            near = (F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"])
            return x["hash"].eqNullSafe(near[0]) | x["hash"].eqNullSafe(near[1])

        return F.sort_array(F.transform(F.filter(windows, twice), lambda x: x["at"]))

    def covered(found: Column) -> Column:
        """Positions from each start to the end of its window, each counted once."""
        first = F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            found,
            first,
            lambda a, at: F.struct((a["sum"] + F.least(F.lit(WINDOW), at - a["last"])).alias("sum"), at.alias("last")),
            lambda a: a["sum"],
        )

    def of_hashes(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        some = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some, covered(_with(F.sort_array(placed), starts))).otherwise(0)

    def window(i: Column) -> Column:
        return F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), window)
    return F.when(F.size(words) < WINDOW, 0).otherwise(_with(hashes, of_hashes))


def _distinct_words(words: Column) -> Column:
    """Sum of the distinct words of consecutive stretches that together cover the array."""
    last = F.floor(F.greatest(F.size(words) - 1, F.lit(0)) / STRETCH).cast("int")
    counts = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.size(F.array_distinct(F.slice(words, i * STRETCH + 1, STRETCH)))
    )
    return F.aggregate(counts, F.lit(0), lambda a, n: a + n)


def _repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measures(documents: DataFrame) -> DataFrame:
    """Counts over the whole text of every document, on which the rules vote.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the characters
    ``# * $ % & | < >``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words within three-word windows that occur twice or more; ``n_distinct``,
    the distinct words of each stretch of 500 words, added up; ``n_short`` words of up to three characters; ``n_capitals``; and ``n_marks``, the
    ASCII punctuation other than comma, hyphen and full stop.  A null text counts as an empty one: all counts are 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("bigint")

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            _repeated_words(words).cast("bigint").alias("n_repeat_words"),
            _distinct_words(words).cast("bigint").alias("n_distinct"),
            F.size(F.filter(words, lambda w: F.length(w) <= 3)).cast("bigint").alias("n_short"),
        )

    return documents.select(
        F.col("doc_id").cast("bigint"),
        _with(_words(text), of_words).alias("w"),
        count(SYMBOLS).alias("n_symbols"),
        _repeated_lines(text).cast("bigint").alias("n_dup_lines"),
        count(r"[A-ZÀ-ÖØ-Þ]").alias("n_capitals"),
        count(r"[!-+/:-@\[-`{-~]").alias("n_marks"),
    ).select(
        "doc_id", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        "w.n_distinct", "w.n_short", "n_capitals", "n_marks",
    )


GOOD, BAD, ABSTAIN = 1, 0, -1

# Each rule: a share of two counts, the range in which it votes, and its vote there.  Elsewhere it
# abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.1, math.inf, BAD),
    "capitals": ("n_capitals / word_chars", 0.3, math.inf, BAD),
    "marks": ("n_marks / n_words", 0.3, math.inf, BAD),
    "repeated_words": ("n_repeat_words / n_words", 0.4, math.inf, BAD),
    "repeated_lines": ("n_dup_lines / n_words", 0.03, math.inf, BAD),
    "few_distinct_words": ("n_distinct / n_words", 0.0, 0.2, BAD),
    "long_words": ("word_chars / n_words", 12.0, math.inf, BAD),
    "varied_words": ("n_distinct / n_words", 0.4, 1.0, GOOD),
    "short_words": ("n_short / n_words", 0.15, 0.48, GOOD),
}


def vote(rule: str) -> Column:
    """1 for a good text, 0 for a bad one, -1 for no opinion, as on texts without words."""
    share, low, high, given = RULES[rule]
    value = F.try_divide(*share.split(" / "))
    return F.when((value >= low) & (value <= high), given).otherwise(ABSTAIN)


@dataclass
class VoteModel:
    """Share of good texts, and how often each rule gives each vote on good and on bad texts."""

    good: float = 0.8
    # How often each rule votes at all on good and on bad texts.
    on_good: dict = field(default_factory=lambda: {r: 0.9 if x[3] == GOOD else 0.01 for r, x in RULES.items()})
    on_bad: dict = field(default_factory=lambda: {r: 0.4 if x[3] == GOOD else 0.3 for r, x in RULES.items()})

    def weights(self, rule: str) -> tuple[float, float]:
        """What the rule's vote, and its silence, add to the log odds of a good text."""
        good, bad = self.on_good[rule], self.on_bad[rule]
        return math.log(good / bad), math.log((1 - good) / (1 - bad))

    def log_odds(self, voted: dict) -> float:
        """Log odds of a good text; ``voted`` tells for each rule whether it votes."""
        odds = math.log(self.good / (1 - self.good))
        return odds + sum(self.weights(r)[0 if v else 1] for r, v in voted.items())


def fit_votes(voted: DataFrame, rounds: int = 50, trust: float = 0.25) -> VoteModel:
    """Estimate a vote model by expectation-maximisation from votes alone, without labels.

    The table is first counted by vote pattern, of which there are at most 2 ** rules, so every text
    takes part and the iterations don't depend on their number.  The starting model, which takes the
    rules to be better than chance, keeps the weight of ``trust`` times all texts.
    """
    start = model = VoteModel()
    patterns = [r.asDict() for r in voted.groupBy(*RULES).count().collect()]
    total = sum(p["count"] for p in patterns)
    for _ in range(rounds if total else 0):
        good = trust * total * start.good
        bad = trust * total - good
        on_good = {r: good * p for r, p in start.on_good.items()}
        on_bad = {r: bad * p for r, p in start.on_bad.items()}
        for p in patterns:
            votes = {r: p[r] != ABSTAIN for r in RULES}
            share = p["count"] / (1 + math.exp(-model.log_odds(votes)))
            good, bad = good + share, bad + p["count"] - share
            for r in RULES:
                on_good[r] += share * votes[r]
                on_bad[r] += (p["count"] - share) * votes[r]
        model = VoteModel(
            good / (good + bad), {r: n / good for r, n in on_good.items()}, {r: n / bad for r, n in on_bad.items()}
        )
    return model


def judge(documents: DataFrame) -> DataFrame:
    """All ``measures`` of every document, and ``quality``, the probability that it is good.

    Each rule votes or abstains on a text; ``fit_votes`` estimates from all texts how far each rule
    can be trusted, and the votes are combined accordingly.  On a text without words every rule
    abstains.  An empty table gives an empty table; only ``doc_id`` and ``text`` are read.
    """
    measured = materialize(measures(documents))
    model = fit_votes(measured.select(*(vote(r).alias(r) for r in RULES)))
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for rule in RULES:
        given, silent = model.weights(rule)
        odds = odds + F.when(vote(rule) == ABSTAIN, silent).otherwise(given)
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds)))
