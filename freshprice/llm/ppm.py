"""Language-model scores by prediction by partial matching over bytes.

Texts are read as their words in lower case with one space between them and a line feed as the end.
A trie holds how often each byte followed each context of up to ``ORDER`` bytes in the training
texts.  A byte is predicted from the longest known context; if it never followed that one, an escape
is paid and the next shorter context decides among the bytes that the longer one didn't exclude.

The price of a byte depends only on itself and the ``ORDER`` bytes before it, together a gram.  All
grams are priced once, in parts of the trie that share a context.  The frequent ones are known on every
executor, the others are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshprice.llm.tables import small_side
from freshprice.llm.text import mix64, word_bytes
from freshprice.session import materialize

ORDER = 5
# Orders below this one are held whole by every part of the trie: at most 2 ** (8 * SHARED) nodes.
SHARED = 3
# Grams that make up at least 1 / MOST_GRAMS of all bytes are priced on every executor.
MOST_GRAMS = 1 << 22
# Likewise words of at least 1 / MOST_WORDS of all tokens are counted on every executor.
MOST_WORDS = 1 << 17
# Counts are passed on when a task holds so many distinct words or so many bytes.
HELD_WORDS = 400_000
HELD_BYTES = 8_000_000
# A part of the trie is priced when a task holds so many grams.
HELD_GRAMS = 1_000_000

END = b""
_PAD = b"\n" * ORDER


def _grams(texts: list[bytes]) -> np.ndarray:
    """The last ``ORDER`` bytes and the next one, at each byte and at the end of every text."""
    data = np.frombuffer(b"".join(_PAD + text + b"\n" for text in texts), np.uint8).astype(np.uint64)
    keys = np.zeros(len(data) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        keys = (keys << np.uint64(8)) | data[i : i + len(keys)]
    # Drop what predicts the padding before each text but the first.
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    wanted = np.ones(len(keys), bool)
    starts = np.cumsum(sizes + ORDER)[:-1]
    for i in range(ORDER):
        wanted[starts - ORDER + i] = False
    return keys[wanted]


def count_corpus(documents: DataFrame, training: Column) -> DataFrame:
    """Counts over whole texts: ``word`` or ``gram`` (the other is null), its ``count`` in training
    texts, and how often it was ``seen`` in all.

    Words are only counted in training texts, grams everywhere.  The word "" is the end of a text.
    """

    def flush(words: Counter, grams: dict[bool, list[np.ndarray]]) -> Iterator[pd.DataFrame]:
        none = pd.array([None] * len(words), "Int64")
        yield pd.DataFrame({"word": list(words), "gram": none, "count": list(words.values()), "trained": True})
        for trained, found in grams.items():
            keys, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            for start in range(0, len(keys), HELD_WORDS):
                part = slice(start, start + HELD_WORDS)
                yield pd.DataFrame(
                    {"word": None, "gram": keys[part].astype(np.int64), "count": counts[part], "trained": trained}
                )

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, grams, held = Counter(), {True: [], False: []}, 0
        for part in parts:
            for start in range(0, len(part), 200):
                piece = part.iloc[start : start + 200]
                texts = {True: [], False: []}
                for text, trained in zip(piece["text"], piece["trained"]):
                    found = word_bytes(text)
                    if trained:
                        words.update(found)
                        words[END] += 1
                    texts[bool(trained)].append(b" ".join(found))
                for trained, some in texts.items():
                    if some:
                        grams[trained].append(_grams(some))
                        held += len(grams[trained][-1])
                if held > HELD_BYTES or len(words) > HELD_WORDS:
                    yield from flush(words, grams)
                    words, grams, held = Counter(), {True: [], False: []}, 0
        if held:
            yield from flush(words, grams)

    texts = documents.select(F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("trained"))
    found = texts.mapInPandas(run, "word binary, gram bigint, count bigint, trained boolean")
    trained = F.sum(F.when(F.col("trained"), F.col("count")).otherwise(0))
    return found.groupBy("word", "gram").agg(trained.alias("count"), F.sum("count").alias("seen"))


@dataclass
class Level:
    """The trie's nodes of one order, sorted: keys, counts, and for each context what it holds."""

    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    # Of the next shorter context: how much its bytes count that this context already knows.
    excluded: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


class Trie:
    """Prices grams by how often training texts have them.

    ``keys`` are distinct grams, or their last ``last + 1`` bytes, and ``counts`` their occurrences.
    ``below`` has the levels of the lowest orders if ``keys`` aren't enough to count those.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, last: int, below: list[Level] | None = None):
        self.levels: list[Level] = list(below or [])
        grams, times = keys, counts
        for order in range(len(self.levels), last + 1):
            keys, places = np.unique(grams & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.bincount(places, times, len(keys))
            contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
            excluded = np.zeros(len(keys))
            if self.levels:
                below = self.levels[-1]
                at, there = _find(below.keys, keys & np.uint64((1 << 8 * len(self.levels)) - 1))
                excluded = np.where(there, below.counts[at], 0) if len(below.keys) else excluded
            sums = [np.add.reduceat(x, first) if len(first) else x for x in (counts, np.ones(len(keys)), excluded)]
            self.levels.append(Level(keys, counts, contexts, *sums))
    def prices(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram after the bytes before it."""
        out = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        # What a longer context knows already, by byte count and by number of bytes.
        known_total, known_distinct = np.zeros(len(grams)), np.zeros(len(grams))
        for order in range(len(self.levels) - 1, -1, -1):
            level = self.levels[order]
            keys = grams[open_] & np.uint64((1 << 8 * (order + 1)) - 1)
            context, there = _find(level.contexts, keys >> np.uint64(8))
            if not there.any():
                continue
            total = np.where(there, level.total[context] - known_total[open_], 0.0)
            distinct = np.where(there, level.distinct[context] - known_distinct[open_], 0.0)
            node, hit = _find(level.keys, keys)
            # The escape counts as often as there are bytes to choose from.  A context whose bytes are
            # all excluded is left without a price.
            some = there & (distinct > 0)
            paid = np.where(hit, level.counts[node], distinct)
            out[open_] += np.log10(np.where(some, paid / np.maximum(total + distinct, 1.0), 1.0))
            known_total[open_] = np.where(there, level.excluded[context], 0.0)
            known_distinct[open_] = np.where(there, level.distinct[context], 0.0)
            open_ = open_[~hit]
        # Bytes that never occurred share what the empty context escapes to.
        out[open_] -= np.log10(np.maximum(256 - known_distinct[open_], 1.0))
        return out


class PriceList:
    """Prices of frequent grams, the most frequent last."""

    def __init__(self, grams: np.ndarray, prices: np.ndarray):
        order = np.argsort(grams)
        self._grams, self._prices = grams[order], prices[order].astype(np.float32)
        # Most grams are found in a single step, in a table in which frequent ones replace others.
        self._bits = max(10, len(grams).bit_length() + 1)
        self._keys = np.full(1 << self._bits, np.iinfo(np.uint64).max, np.uint64)
        self._values = np.zeros(1 << self._bits, np.float32)
        slots = self._slots(grams)
        self._keys[slots], self._values[slots] = grams, prices

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (mix64(grams) >> np.uint64(64 - self._bits)).astype(np.int64)

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """For every text with its end, the sum of the listed prices and the grams without one."""
        grams = _grams(texts)
        slots = self._slots(grams)
        listed = self._keys[slots] == grams
        out = np.where(listed, self._values[slots], 0.0)
        others = np.flatnonzero(~listed)
        at, there = _find(self._grams, grams[others])
        out[others[there]] = self._prices[at[there]]
        rare = others[~there]
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        sums = np.add.reduceat(out, np.concatenate([[0], ends[:-1]]))
        return sums, np.split(grams[rare].astype(np.int64), np.searchsorted(rare, ends[:-1]))


def price_grams(grams: DataFrame) -> DataFrame:
    """``gram``, ``seen`` and ``price``, the log10 probability of its last byte, of all counted grams.

    All that decides on a gram's price at the orders from ``SHARED`` on has the same ``SHARED`` bytes
    before the last one, so tasks price such groups on their own.  A group has at most
    2 ** (8 * (ORDER + 1 - SHARED)) grams, however large the corpus is.
    """
    ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * SHARED) - 1)).alias("ending")
    short = grams.where("count > 0").groupBy(ending).agg(F.sum("count").alias("count")).toPandas()
    below = Trie(short["ending"].to_numpy(np.uint64), short["count"].to_numpy(np.float64), SHARED - 1).levels
    shared = grams.sparkSession.sparkContext.broadcast(below)

    def priced(part: pd.DataFrame) -> pd.DataFrame:
        keys, counts = part["gram"].to_numpy(np.uint64), part["count"].to_numpy(np.float64)
        trie = Trie(keys[counts > 0], counts[counts > 0], ORDER, shared.value)
        return pd.DataFrame({"gram": part["gram"], "seen": part["seen"], "price": trie.prices(keys)})

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for part in parts:
            if part.empty:
                continue
            held.append(part)
            size += len(part)
            last = part["context"].iloc[-1]
            if size >= HELD_GRAMS and held[0]["context"].iloc[0] != last:
                # The last group may go on in the next part.
                found = pd.concat(held)
                whole = found["context"] != last
                yield priced(found[whole])
                held, size = [found[~whole]], int((~whole).sum())
        if held:
            yield priced(pd.concat(held))

    context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    grouped = grams.select("gram", "count", "seen", context.alias("context")).repartition("context")
    return grouped.sortWithinPartitions("context").mapInPandas(run, "gram bigint, seen bigint, price double")


def score(documents: DataFrame, training: Column) -> DataFrame:
    """Score every whole text by a trie and by word frequencies, both learned from training rows.

    ``training`` is a condition on the columns of ``documents``.  Returns ``doc_id``, ``n_tokens``
    (words and the end), ``n_known`` (those that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies) and ``score`` (by the trie).

    A null text is an empty one, whose only token is its end.  Without training rows no token is
    known and all bytes are equally likely.  Rows that repeat a ``doc_id`` are returned once each.
    """
    counts = materialize(count_corpus(documents, training))
    words = counts.where("word is not null").select("word", "count")
    tokens, distinct = (x or 0 for x in words.agg(F.sum("count"), F.count("*")).first())
    frequent = F.col("count") * MOST_WORDS >= tokens
    common = {bytes(r[0]): r[1] for r in words.where(frequent).collect()}
    prices = materialize(price_grams(counts.where("gram is not null")))
    listed = F.col("seen") * MOST_GRAMS >= (prices.agg(F.sum("seen")).first()[0] or 0)
    top = prices.where(listed).toPandas().sort_values("seen")
    price_list = PriceList(top["gram"].to_numpy(np.uint64), top["price"].to_numpy(np.float64))
    shared = documents.sparkSession.sparkContext.broadcast((price_list, common))
    low = 0.5 * (distinct + 1)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        price_list, common = shared.value
        prices = {w: float(np.log10((c + 0.5) / (tokens + low))) for w, c in common.items()}
        for part in parts:
            for start in range(0, len(part), 200):
                piece = part.iloc[start : start + 200]
                split = [word_bytes(text) for text in piece["text"]]
                rows = []
                scores, unlisted = price_list.score([b" ".join(found) for found in split])
                for row, doc_id, found, total, grams in zip(piece["row"], piece["doc_id"], split, scores, unlisted):
                    found.append(END)
                    known = [p for p in map(prices.get, found) if p is not None]
                    rare = Counter(w for w in found if w not in prices) if len(known) < len(found) else {}
                    times = list(rare.values())
                    rows.append((row, doc_id, len(found), len(known), sum(known), total, list(rare), times, grams))
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = (
        "row bigint, doc_id bigint, n_tokens bigint, n_common bigint, common_score double, "
        "common_price double, rare array<binary>, times array<bigint>, grams array<bigint>"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    scored = materialize(texts.withColumn("text", F.col("text").cast("string")).mapInPandas(run, schema))

    # Rare words are looked up by a join; none of them makes up more than 1 / MOST_WORDS of the tokens.
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x"))
    rare = rare.select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    looked = rare.join(words.where(~frequent), "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    sums = looked.groupBy("row").agg(
        F.sum(F.col("times") * F.log10((F.col("count") + 0.5) / (tokens + low))).alias("rare_score"),
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
    )
    # So are the grams without a listed price, each of which makes up less than 1 / MOST_GRAMS of all.
    unlisted = scored.select("row", F.explode("grams").alias("gram"))
    others = small_side(prices.where(~listed).select("gram", "price"))
    paid = unlisted.join(others, "gram").groupBy("row").agg(F.sum("price").alias("rare_price"))
    return scored.drop("rare", "times", "grams").join(sums, "row", "left").join(paid, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("common_price") + F.coalesce("rare_price", F.lit(0.0))).alias("score"),
    )
