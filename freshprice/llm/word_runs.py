"""Repetition in texts: stretches of words that repeat with some period, and texts without them.

Grouping suffixes by their longest Lyndon prefix, as the first phase of Baier's suffix sorter does,
gives the Lyndon array of a word sequence.  Under one of two opposite word orders, the Lyndon words
in it include a root of every run; runs are found by extending those roots both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents whose results are handed on at a time.
SLICE = 500
# How often a text is split at its rare words before the rest is searched as it is.
SPLITS = 8


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position of ``ranks``.

    Suffixes lie in groups by their first ranks, the greatest group last.  Groups are taken out of the
    text from the last one down.  What stands right of a suffix then is the next smaller one, where its
    Lyndon word ends.  The suffix left of it begins with a word that goes on over the ones taken out:
    it moves to a new group just above its old one, the higher the more of them followed it.
    """
    n = len(ranks)
    # Position 0 stands for the start of the text and n + 1 for its end.
    layout = (np.argsort(ranks, kind="stable") + 1).tolist()
    first = [-1, *np.searchsorted(np.sort(ranks), ranks).tolist()]
    size = np.bincount(first[1:], minlength=n).tolist()
    place, left, right = [0] * (n + 1), list(range(-1, n + 1)), list(range(1, n + 3))
    for slot, i in enumerate(layout):
        place[i] = slot
    lengths, end = np.zeros(n + 1, np.int64), n
    while end:
        start = first[layout[end - 1]]
        followers: dict[int, int] = {}
        for i in sorted(layout[start:end]):
            before, after = left[i], right[i]
            lengths[i] = after - i
            right[before], left[after] = after, before
            followers[before] = followers.get(before, 0) + 1
        followers.pop(0, None)
        end = start
        grown = sorted(((count, first[i], i) for i, count in followers.items()), reverse=True)
        for (_, old), moved in groupby(grown, key=lambda x: x[:2]):
            moved = [i for _, _, i in moved]
            size[old] -= len(moved)
            new = old + size[old]
            size[new] = len(moved)
            for slot, i in enumerate(moved, new):
                other = layout[slot]
                layout[place[i]], place[other] = other, place[i]
                layout[slot], place[i], first[i] = i, slot, new
    return lengths[1:]


def _block_names(ranks: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number for the block of that many ranks at each position; equal
    blocks have equal numbers."""
    names = [ranks.astype(np.int64)]
    while 2 ** len(names) <= len(ranks):
        last, half = names[-1], 2 ** (len(names) - 1)
        pairs = last[:-half] * (len(ranks) + 1) + last[half:]
        names.append(np.unique(pairs, return_inverse=True)[1])
    return names


def _extension(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many equal ranks follow one another from ``a`` and ``b`` on, rightwards (step 1) or
    leftwards (step -1); ``a`` lies left of ``b``."""
    found = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        size = 2**level
        back = 0 if step == 1 else size - 1
        at_a, at_b = a + step * found - back, b + step * found - back
        fits = np.flatnonzero((at_a >= 0) & (at_b < len(names[level])))
        found[fits[names[level][at_a[fits]] == names[level][at_b[fits]]]] += size
    return found


def _runs_of(ranks: np.ndarray, periods: int, least: int) -> np.ndarray:
    names = _block_names(ranks)
    start = np.arange(len(ranks))
    found = []
    for order in (ranks, ranks.max() - ranks):
        period = lyndon_lengths(order)
        roots = np.flatnonzero(start + period < len(ranks))
        a, p = roots, period[roots]
        before = _extension(names, a - 1, a + p - 1, -1)
        length = before + p + _extension(names, a, a + p, 1)
        found.append(np.stack([a - before, length, p], axis=1)[length >= np.maximum(least, periods * p)])
    return np.unique(np.concatenate(found), axis=0)


def find_runs(ranks: np.ndarray, periods: int = 2, least: int = 2) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of small numbers, ordered by start.

    A run is a stretch with a smallest period, of at least ``periods`` (2 or more) periods and
    ``least`` positions, that can't be extended.  A number in it occurs ``periods`` times there, so the
    sequence is first split, a few times over, at numbers that are rarer than that.
    """
    todo, found = [(0, ranks, 0)], [np.empty((0, 3), np.int64)]
    while todo:
        start, part, depth = todo.pop()
        part = np.unique(part, return_inverse=True)[1] if depth else part
        rare = np.flatnonzero(np.bincount(part, minlength=1)[part] < periods)
        if len(part) < max(least, periods):
            continue
        if not len(rare) or depth == SPLITS:
            found.append(_runs_of(part, periods, least) + [start, 0, 0])
            continue
        edges = np.concatenate(([-1], rare, [len(part)]))
        for i in np.flatnonzero(np.diff(edges) > max(least, periods)):
            todo.append((start + edges[i] + 1, part[edges[i] + 1 : edges[i + 1]], depth + 1))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(text: str | None, periods: int, least: int) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of words in a text, and the text with one period left of each."""
    words = text.encode("utf-8", "replace").split() if text else []
    ranks = {word: i for i, word in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.fromiter(map(ranks.__getitem__, words), np.int64, len(words)), periods, least)
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return [tuple(run) for run in runs.tolist()], b" ".join(words).decode()


def word_runs(documents: DataFrame, periods: int = 4, least: int = 6) -> DataFrame:
    """``doc_id``, the ``runs`` of words in each text, and the text without repeats as ``collapsed``.

    A run is a stretch of at least ``least`` words and ``periods`` (2 or more) times its smallest
    period, whose words equal those one period on, and that no neighbouring word extends.  ``runs``
    holds ``start`` (number of its first word, from 0), ``length`` and ``period`` in words, ordered by
    start, then period.  ``collapsed`` has the words that no run contains beyond its first period,
    joined by single spaces.

    A null or empty text has no runs and an empty ``collapsed``.  Repeated rows give repeated rows, and
    rows without ``doc_id`` are kept.  Of other columns than ``doc_id`` and ``text`` none is read.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), SLICE):
                some = part.iloc[at : at + SLICE]
                found = [collapse(text, periods, least) for text in some["text"]]
                columns = {"doc_id": some["doc_id"].astype("Int64").array, "runs": [x[0] for x in found]}
                yield pd.DataFrame(columns | {"collapsed": [x[1] for x in found]})

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return texts.mapInPandas(run, schema)
