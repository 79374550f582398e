"""Word runs, spelling variants and vector search against brute force, with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from freshprice.llm import queries, spelling, vector_search, word_runs


def _runs(words, periods, least):
    """All maximal stretches by comparing every word with the one a period on."""
    found = []
    for p in range(1, len(words)):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            size, smaller = end - start + p, range(1, p)
            if end > start and size >= max(least, periods * p):
                part = words[start : start + size]
                if not any(part[q:] == part[:-q] for q in smaller):
                    found.append((start, size, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice((1, 2, 3, 5))) for _ in range(rng.randrange(40))]
        ranks = np.unique(words, return_inverse=True)[1] if words else np.empty(0, np.int64)
        for periods, least in ((2, 2), (3, 1), (4, 6)):
            assert [tuple(r) for r in word_runs.find_runs(ranks, periods, least)] == _runs(words, periods, least)


def test_lyndon_lengths_reach_the_next_smaller_suffix():
    rng = random.Random(2)
    for _ in range(500):
        ranks = [rng.randrange(3) for _ in range(rng.randrange(1, 30))]
        want = [next((k for k in range(i + 1, len(ranks)) if ranks[k:] < ranks[i:]), len(ranks)) - i for i in range(len(ranks))]
        assert word_runs.lyndon_lengths(np.array(ranks)).tolist() == want


def test_texts_lose_their_repeats(documents):
    long = "again and " * 40_000
    rows = [(1, "x a b a b a b a b y"), (2, None), (3, ""), (4, "no no\tno no no"), (5, long), (None, "a a a a a a"), (1, "one")]
    found = word_runs.word_runs(documents(rows)).collect()
    got = sorted((r["doc_id"] or 0, r["collapsed"], [tuple(x) for x in r["runs"]]) for r in found)
    assert got == [
        (0, "a", [(0, 6, 1)]), (1, "one", []), (1, "x a b y", [(1, 8, 2)]), (2, "", []), (3, "", []),
        (4, "no no no no no", []), (5, "again and", [(0, 80_000, 2)]),
    ]
    assert word_runs.word_runs(documents([])).count() == 0


def test_digests_name_the_run_with_most_periods(documents):
    rows = [(1, "a b a b a b a b a c c c c c c c d"), (2, None)]
    first, second = sorted(queries.repetition_digests(documents(rows)).collect(), key=lambda r: r["doc_id"])
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (2, 9, 7, 1, 7000)
    assert (second["n_runs"], second["start"], second["exponent_milli"]) == (0, None, None)
    assert second["runs_sha256"] == second["collapsed_sha256"]


def _near(a, b):
    """Edit distance of exactly one, by trying every edit."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("part_words, searches", [(50_000, 50_000), (3, 5)])
def test_variants_match_brute_force(documents, monkeypatch, part_words, searches):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    monkeypatch.setattr(spelling, "SEARCHES", searches)
    rng, rows = random.Random(3), [(1, None), (2, ""), (None, "ÉCLAIR éclair " * 3), (3, "x" * 50_000 + " 1-2")]
    rows += [(4, " ".join(["zzzzyyy"] * 3 + ["ZZZZyyx"] * 6 + ["zzzzyxx"] * 12 + ["zzzzxxx"] * 24))]
    words = ["".join(rng.choice("abcé") for _ in range(rng.randrange(4, 8))) for _ in range(60)]
    rows += [(i, " ".join(rng.choices(words, range(1, 61), k=50)) + ".") for i in range(10, 40)]
    texts = [(text or "").encode().lower().decode() for _, text in rows]
    counts = Counter(w for text in texts for w in spelling.LETTERS.findall(text))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    want = set()
    form = {}
    for a in counts:
        near = [b for b in counts if _near(a, b)]
        best = min(near, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 2 * counts[a] else None
        want.add((a, form[a], counts[a], len(near), counts.get(form[a])))
    found = spelling.variants(documents(rows)).collect()
    assert {(r["word"], r["form"], r["n"], r["n_near"], r["form_n"]) for r in found} == want
    for r in found:
        last = r["word"]
        while form[last]:
            last = form[last]
        assert r["root"] == last
    assert {r["word"]: r["root"] for r in found}["zzzzyyy"] == "zzzzxxx"


def test_no_words_have_no_variants(documents):
    assert spelling.variants(documents([])).count() == 0


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    rng = random.Random(4)
    rows = [(i, [rng.choice((0, 0, 1, -2, 3)) for _ in range(6)], 1) for i in range(200)]
    rows += [(None, [9] * 6, 1), (300, None, 1), (301, [1, None], 1), (302, [], 1), (303, [5], 1), (304, [50] * 7, 1), (304, [50] * 7, 1)]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>, score int")
    usable = [(i, w) for i, w, _ in rows if i is not None and w is not None and None not in w]
    want = set()
    for q, weights in {i: w for i, w in usable if i % 20 == 0 or i == 304}.items():
        scored = sorted((-sum(x * y for x, y in zip(weights, w)), i) for i, w in usable if i != q)
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scored[:5])}
    found = vector_search.top_products(table, table.where("vec_id % 20 = 0 or vec_id = 304")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert vector_search.top_products(table, table.where("false")).count() == 0
    assert vector_search.top_products(table.where("vec_id = 20"), table.where("vec_id = 20")).count() == 0
