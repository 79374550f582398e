"""Spelling variants: words that differ by one letter, grouped around the common form.

Words lie in a trie by how often each group of letters occurs in them.  One changed, added or missing
letter moves at most one count up and one down, so a search of the trie that may spend one surplus and
one deficit reaches every near word.  The upper levels of the trie are the keys by which Spark deals
out words and searches; the rest is built and searched in tasks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshprice.llm.tables import small_side
from freshprice.session import materialize

# The letters that words are made of; all others separate them.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# One group of letters for each level of the trie.  Letters named nowhere make up the last level.
GROUPS = ("e", "a", "i", "o", "r", "n", "t", "s", "l", "u", "dw", "cf", "mv", "pk", "gyj", "hq", "bxz")
LEVELS = len(GROUPS) + 1
# Levels by which words are dealt out, and the most words in a part of the trie, on average.
UPPER = 4
PART_WORDS = 50_000
# Words in a leaf, beyond which it becomes a node where a level is left.
LEAF_WORDS = 16
# Searches that a task makes together.
SEARCHES = 50_000
# Distinct words that a task counts before it hands their counts on.
HELD_WORDS = 500_000

_LEVEL_OF = np.full(256, LEVELS - 1)
for _level, _letters in enumerate(GROUPS):
    _LEVEL_OF[list(_letters.encode("latin-1"))] = _level


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: maximal runs of letters, A-Z in lower case."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def held() -> pd.DataFrame:
            return pd.DataFrame({"word": list(counts), "n": list(counts.values())})

        for part in parts:
            for text in part["text"]:
                counts.update(LETTERS.findall(text.encode("utf-8", "replace").lower().decode()) if text else ())
                if len(counts) > HELD_WORDS:
                    yield held()
                    counts.clear()
        if counts:
            yield held()

    found = documents.select(F.col("text").cast("string")).mapInPandas(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """A row for each word: how many of its letters each group has."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    return np.bincount(owner * LEVELS + _LEVEL_OF[letters], minlength=len(words) * LEVELS).reshape(-1, LEVELS)


def branches(counts: tuple[int, ...], surplus: int = 1, deficit: int = 1) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """Counts that the upper levels of a near word may have, and what is left to spend below them."""
    if not counts:
        yield (), surplus, deficit
        return
    here, rest = counts[0], counts[1:]
    for change in range(-min(deficit, here), surplus + 1):
        for below, more, less in branches(rest, surplus - max(change, 0), deficit - max(-change, 0)):
            yield (here + change, *below), more, less


def differ_by_one(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def halves(words: list[str]) -> np.ndarray:
    """Checksums of the first halves of words and of what they would be were the words one letter
    shorter, and the same of their last halves.

    One changed letter leaves a half as it is, so near words share a checksum: both their own, or that
    of the shorter word and the second kind of the longer.
    """
    found = np.empty((4, len(words)), np.int64)
    for i, word in enumerate(words):
        raw, size = word.encode("latin-1"), len(word)
        for k, length in enumerate((size, size - 1)):
            half = length // 2
            found[k, i] = zlib.crc32(raw[:half], length)
            found[2 + k, i] = zlib.crc32(raw[size - half :], length)
    return found


class LetterTrie:
    """Words of one branch by their lower letter counts.

    The rows are sorted by their counts, so that a node is a stretch of rows and its children are the
    stretches with one count at the next level.
    """

    def __init__(self, rows: pd.DataFrame):
        words = rows["word"].tolist()
        counts = letter_counts(words)[:, UPPER:]
        order = np.lexsort(counts.T[::-1])
        self.counts, self.n = counts[order], rows["n"].to_numpy()[order]
        self.words = [words[i] for i in order]
        self.halves = halves(self.words)

    def search(self, words: list[str], surplus: np.ndarray, deficit: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a place in ``words`` and the row of a near word, depth first."""
        counts, asked = letter_counts(words)[:, UPPER:], halves(words)
        stack = [(0, 0, len(self.words), np.arange(len(words)), surplus, deficit)]
        while stack:
            level, start, end, asking, more, less = stack.pop()
            if end - start <= LEAF_WORDS or level == counts.shape[1]:
                for at in range(start, end, LEAF_WORDS):
                    rows = slice(at, min(at + LEAF_WORDS, end))
                    alike = np.zeros((len(asking), rows.stop - at), bool)
                    for mine, theirs in ((0, 0), (0, 1), (1, 0), (2, 2), (2, 3), (3, 2)):
                        alike |= asked[mine][asking, None] == self.halves[theirs][rows]
                    for i, row in zip(*np.nonzero(alike)):
                        if differ_by_one(words[asking[i]], self.words[at + row]):
                            yield asking[i], at + row
                continue
            values, starts = np.unique(self.counts[start:end, level], return_index=True)
            for value, low, high in zip(values, starts, [*starts[1:], end - start]):
                change = value - counts[asking, level]
                within = (change <= more) & (-change <= less)
                if within.any():
                    up, down = np.maximum(change[within], 0), np.maximum(-change[within], 0)
                    stack.append((level + 1, start + low, start + high, asking[within], more[within] - up, less[within] - down))


def _visits(words: DataFrame) -> DataFrame:
    """Rows for each word: one in its own branch, where it lives, and one in each that it searches.

    Of two branches only one is searched for words of the other, for the sake of both.  ``role`` is 0
    where the word lives, 1 for a search there and 2 for one elsewhere.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple[int, ...], list] = {}
        for part in parts:
            for at in range(0, len(part), 2000):
                some, rows = part.iloc[at : at + 2000], []
                uppers = map(tuple, letter_counts(some["word"].tolist())[:, :UPPER].tolist())
                for word, n, upper in zip(some["word"], some["n"], uppers):
                    if upper not in known:
                        entered = [(b, 1 + (b != upper), *left) for b, *left in branches(upper) if b >= upper]
                        known[upper] = [(" ".join(map(str, b)), *rest) for b, *rest in [(upper, 0, 0, 0), *entered]]
                    rows += [(*branch, word, n) for branch in known[upper]]
                yield pd.DataFrame(rows, columns=["branch", "role", "surplus", "deficit", "word", "n"])

    return words.mapInPandas(run, "branch string, role int, surplus int, deficit int, word string, n bigint")


def _near(trie: LetterTrie, asking: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The near words that searches find, summed up for each word on either side."""
    words, n, role = asking["word"].tolist(), asking["n"].tolist(), asking["role"].tolist()
    near = []
    for i, row in trie.search(words, asking["surplus"].to_numpy(), asking["deficit"].to_numpy()):
        near.append((words[i], trie.words[row], trie.n[row]))
        if role[i] == 2:
            near.append((trie.words[row], words[i], n[i]))
    if near:
        near = pd.DataFrame(near, columns=["word", "form", "form_n"])
        best = near.sort_values(["form_n", "form"], ascending=[False, True]).groupby("word", sort=False)
        yield best.first().assign(n_near=best.size()).reset_index()


def _answers(rows: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Build one part of the trie from the words that live there, which come first, and search it."""
    own, asking, trie = [], [], None
    for some in rows:
        own.append(some[some["role"] == 0])
        asking.append(some[some["role"] > 0])
        if sum(map(len, asking)) >= SEARCHES:
            trie = trie or LetterTrie(pd.concat(own))
            yield from _near(trie, pd.concat(asking))
            asking = []
    if asking:
        yield from _near(trie or LetterTrie(pd.concat(own)), pd.concat(asking))


def _found(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pieces = (piece for part in parts for piece in part.groupby(["branch", "part"], sort=False))
    for _, same in groupby(pieces, key=lambda piece: piece[0]):
        yield from _answers(rows for _, rows in same)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word`` with near words: their number ``n_near``, the ``form`` of
    greatest ``n`` among them (ties: the smallest) and its ``form_n``.

    Branches with many words are split into parts, each of which every search there visits.
    """
    visits = _visits(words)
    sizes = visits.where("role = 0").groupBy("branch").count()
    parts = materialize(sizes.select("branch", F.ceil(F.col("count") / PART_WORDS).cast("int").alias("parts")))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    dealt = visits.join(small_side(parts), "branch").withColumn("part", F.explode(F.when(F.col("role") > 0, every).otherwise(own)))
    ordered = dealt.repartition("branch", "part").sortWithinPartitions("branch", "part", "role")
    columns = ordered.select("branch", "part", "word", "n", "role", "surplus", "deficit")
    schema = "word string, n_near bigint, form string, form_n bigint"
    found = columns.mapInPandas(_found, schema)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last of its forms.  A form occurs at least twice as often as its word, so
    chains are short; each round doubles the steps taken."""
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = materialize(reached.join(reached.toDF("root", "next"), "root"))
        if further.isEmpty():
            return reached
        moved = reached.join(further.select("word", "next"), "word", "left")
        reached = materialize(moved.select("word", F.coalesce("next", "root").alias("root")))


def variants(documents: DataFrame, length: int = 5, times: int = 3) -> DataFrame:
    """Words of the texts with the common form each may be a variant of.

    Words are maximal runs of letters with A-Z in lower case, of at least ``length`` code points, that
    occur at least ``times`` times in all texts.  Two are near if one inserted, deleted or replaced
    code point turns one into the other.  Returns ``word``; ``form``, its most frequent near word (ties:
    the smallest) if that occurs at least twice as often, else null; ``root``, where forms lead in the
    end, the word itself if it has none; ``n``; ``n_near``, the number of near words; ``form_n``.

    Null and empty texts have no words; repeated rows count each.  Only ``text`` is read.
    """
    counted = word_counts(documents).where((F.length("word") >= length) & (F.col("n") >= times))
    words = materialize(counted)
    joined = words.join(near_words(words), "word", "left")
    often = F.col("form_n") >= 2 * F.col("n")
    found = materialize(joined.select(
        "word", F.when(often, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("form_n")).alias("form_n"),
    ))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
