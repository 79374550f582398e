"""Find benchmark passages in training documents with spaced seeds that tolerate changed words."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshprice.llm.tables import small_side
from freshprice.session import materialize

# An overlap is a leak if so many of up to so many aligned words are equal.
SPAN = 13
EQUAL_PERCENT = 80
# Word offsets that a seed compares; the offsets it leaves out may hold other words.  However the
# changed words of an overlap lie, one of the seeds fits between them somewhere.
SEEDS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
# The same for items of less than ``SPAN`` words.  Those of less than ``TOLERANT`` must be unchanged.
SHORT_SEEDS = ((0, 1, 2, 3), (0, 1, 2, 4))
TOLERANT = 8


def seeds_for(length: int) -> tuple[tuple[int, ...], ...]:
    """The seeds that find items of so many words."""
    return SEEDS if length >= SPAN else SHORT_SEEDS if length >= TOLERANT else (tuple(range(length)),)


def tokens(text: str) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    plain = F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))
    return F.array_remove(F.split(plain, r"[^\p{L}\p{N}]+"), "")


def _seed_hashes(words: Column, seed: tuple) -> Column:
    """Hash of the seed's words at every position at which it fits."""
    last = F.size(words) - seed[-1] - 1
    salt = F.lit(str(seed))
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(salt, *(F.get(words, i + k) for k in seed)))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def _seeded(table: DataFrame, keys: list[str], text: str, seeds: Iterable[tuple[int, ...]]) -> DataFrame:
    """A row for each seed and position: the keys, ``hash`` and ``at``."""

    def all_hashes(words: Column) -> Column:
        return F.array(*(_seed_hashes(words, seed) for seed in seeds))

    per_seed = table.select(*keys, F.explode(F.transform(F.array(tokens(text)), all_hashes)[0]).alias("hashes"))
    return per_seed.select(*keys, F.posexplode("hashes").alias("at", "hash"))


def _best_overlap(words: Column, item: Column, shift: Column) -> Column:
    """Most equal words in any run of ``SPAN`` aligned words, or in the whole item if it is shorter."""
    # Both arrays are cut to the aligned range before they are compared word by word.
    item_start, start = F.greatest(-shift, F.lit(0)), F.greatest(shift, F.lit(0))
    length = F.least(F.size(item) - item_start, F.size(words) - start)
    pairs = F.zip_with(
        F.slice(words, start + 1, length), F.slice(item, item_start + 1, length), lambda a, b: (a == b).cast("int")
    )

    def runs(equal: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(equal) - SPAN, F.lit(0)))
        return F.array_max(
            F.transform(starts, lambda i: F.aggregate(F.slice(equal, i + 1, SPAN), F.lit(0), lambda s, x: s + x))
        )

    return F.transform(F.array(pairs), runs)[0]


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold passages of a benchmark: ``doc_id``, ``item_id``, ``equal_words``.

    Texts are compared as lower-case words without punctuation.  Hashes under two seeds, fixed masks
    that ignore some word positions, find places where a document and a benchmark item may align;
    there the texts are compared word by word.  A leak is a run of 13 aligned words (the whole item
    if it is shorter) of which at least 80 percent are equal; ``equal_words`` counts them.

    One row per document and item, however often the passage occurs.  Items of less than 8 words count
    only where all their words follow one another unchanged.  Null and empty texts never match, nor do
    rows without ``doc_id``.  Only ``doc_id``, ``item_id`` and the two ``text`` columns are read.
    """
    named = documents.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null").distinct()
    length = F.least(F.size(tokens("text")), F.lit(SPAN))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect() if r[0])
    if not lengths:
        return named.where("false").selectExpr("doc_id", "doc_id as item_id", "doc_id as equal_words")
    # Texts are only hashed under seeds that some item needs.
    parts = [_seeded(items.where(length == n), ["item_id"], "text", seeds_for(n)) for n in lengths]
    # A repeated run of words aligns in the same ways from its first position in the item.
    wanted = reduce(DataFrame.unionByName, parts).groupBy("item_id", "hash").agg(F.min("at").alias("item_at"))
    seeds = sorted({seed for n in lengths for seed in seeds_for(n)})
    hits = _seeded(named, ["doc_id"], "text", seeds).join(small_side(materialize(wanted)), "hash")
    hits = materialize(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    words = named.select("doc_id", "text").join(small_side(hits.select("doc_id").distinct()), "doc_id", "left_semi")
    words = words.select("doc_id", tokens("text").alias("words"))
    aligned = hits.join(words, "doc_id").join(small_side(items.select("item_id", tokens("text").alias("item"))), "item_id")
    overlaps = aligned.select(
        "doc_id",
        "item_id",
        _best_overlap(F.col("words"), F.col("item"), F.col("shift")).alias("equal_words"),
        F.least(F.size("item"), F.lit(SPAN)).alias("span"),
    )
    found = overlaps.where(100 * F.col("equal_words") >= EQUAL_PERCENT * F.col("span"))
    return found.groupBy("doc_id", "item_id").agg(F.max("equal_words").cast("bigint").alias("equal_words"))
