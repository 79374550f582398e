"""Hashed features of words: the word itself and its character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshprice.llm.text import mix64

GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 20


class WordFeatures:
    """The features of a list of distinct words: bucket ``ids``, and for each the ``owner`` word."""

    def __init__(self, words: Iterable[str]):
        framed = [f"<{word}>" for word in words]
        letters = np.frombuffer("".join(framed).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, framed), np.int64, len(framed))
        ends = np.cumsum(lengths)
        owner = np.repeat(np.arange(len(framed)), lengths)
        place = np.arange(len(letters)) - np.repeat(ends - lengths, lengths)
        room = np.repeat(ends, lengths) - np.arange(len(letters))
        spelled = mix64(letters + (place.astype(np.uint64) << np.uint64(32)))
        self.count = len(framed)
        self.hashes = np.add.reduceat(spelled, ends - lengths) if framed else np.empty(0, np.uint64)
        ids, owners = [self._bucket(self.hashes)], [np.arange(len(framed))]
        rolled = mix64(letters)
        for n in range(2, max(GRAMS) + 1):
            rolled = mix64(rolled[:-1]) + letters[n - 1 :] if len(rolled) > 1 else rolled[:0]
            if n in GRAMS:
                fits = room[: len(rolled)] >= n
                ids.append(self._bucket(mix64(rolled[fits] + np.uint64(n))))
                owners.append(owner[: len(rolled)][fits])
        self.ids, self.owner = np.concatenate(ids), np.concatenate(owners)

    @staticmethod
    def _bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For every word, the sum of its features' weights."""
        return np.bincount(self.owner, weights[self.ids], self.count)

    def grouped(self) -> list[np.ndarray]:
        """For every word, its feature ids."""
        order = np.argsort(self.owner, kind="stable")
        return np.split(self.ids[order], np.cumsum(np.bincount(self.owner, minlength=self.count))[:-1])


def in_pieces(score: Callable[[list], np.ndarray], texts: list, size: int = 200) -> np.ndarray:
    """Scores of all texts, of which few are taken apart at a time."""
    return np.concatenate([np.empty(0), *(score(texts[i : i + size]) for i in range(0, len(texts), size))])


def sampled_texts(documents: DataFrame, ids: DataFrame, most: int) -> list[tuple[int, str]]:
    """Texts of up to ``most`` documents named in ``ids.doc_id``, chosen by a hash of the id.

    Only ids are sorted and sent to the executors; the texts themselves aren't shuffled.
    """
    wanted = ids.select(F.col("doc_id").cast("bigint")).where("doc_id is not null")
    chosen = [r[0] for r in wanted.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()]
    if not chosen:
        return []
    named = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    side = documents.sparkSession.createDataFrame([(x,) for x in chosen], "doc_id bigint")
    return sorted(map(tuple, named.join(F.broadcast(side), "doc_id").collect()))
