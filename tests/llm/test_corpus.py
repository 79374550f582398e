"""Corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import array
import gc
import os
import random
import re
import weakref
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freshprice.llm import decontamination, main_text, mixing, near_duplicates, ppm, token_planes, toxicity, url_filter, weak_rules
from freshprice.llm import subword_quality
from freshprice.llm.components import connected_components

SPACE = "[\x20\x09-\x0d]+"
ODD = [(None, "lost row"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two words"), (5, "two words"), (6, "Ärger, o'clock!")]


def _words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def _prose(seed, size):
    """Made-up words, always the same for a seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(200)) for _ in range(size))


def test_near_duplicates_match_brute_force(documents):
    rng, rows = random.Random(1), list(ODD)
    for family in range(12):
        base = _prose(family, 60).split()
        for copy in range(8):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(60)] = f"new{rng.randrange(10**6)}"
            rows.append((100 + 10 * family + copy, " ".join(text)))
    sets = defaultdict(set)
    for i, text in rows:
        w = (text or "").lower().split()
        if w and i is not None:
            sets[i] |= {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))}
    group = {i: i for i, _ in rows}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(documents(rows), 3, 85).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found if r["doc_id"] is not None)


def _letters(count, gap):
    """Made-up letters from one form: 12 blanks of 6 values, ``gap`` fixed words before each.

    Every tenth letter is its predecessor with one more word at the end.
    """
    rng, rows = random.Random(3), []
    for i in range(count):
        blanks = [f"blank{k}value{rng.randrange(6)}" for k in range(12)]
        text = " ".join(" ".join([f"form{k}word{j}" for j in range(gap)] + [blanks[k]]) for k in range(12))
        rows.append((i, rows[-1][1] + " again" if i % 10 == 9 else text))
    return rows


@pytest.mark.parametrize("gap", [4, 8])
def test_letters_from_one_form_are_not_all_compared(documents, monkeypatch, gap):
    compared, confirm = [], near_duplicates.confirm

    def counting(pairs, sets, percent):
        compared[-1] += pairs.count()
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "confirm", counting)
    for count in (400, 1600):
        compared.append(0)
        rows = _letters(count, gap)
        found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(documents(rows), 3, 85).collect()}
        sets = []
        for _, text in rows:
            w = text.split()
            sets.append({hash(tuple(w[k : k + 3])) for k in range(len(w) - 2)})
        group = list(range(count))
        links = [(a, b) for b in range(count) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
        for _ in range(5):
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert found == dict(enumerate(group))

    assert compared[1] < 8 * compared[0]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100 + i, 99) for i in range(50)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {n: c for n, c in found.items() if n < 50} == {i: 10 for i in range(11, 41)}
    assert {found[n] for n in range(100, 150)} == {99}


def test_the_words_of_an_encoder_are_freed_with_it():
    encoder = token_planes.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode("Fresh bread, sold by noon")
    kept = [weakref.ref(encoder), weakref.ref(encoder._words), weakref.ref(encoder._pieces)]
    gc.disable()
    try:
        del encoder
        assert [ref() for ref in kept] == [None] * 3
    finally:
        gc.enable()


def test_token_store_round_trip(spark, documents, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [r for r in ODD if r[0] != 5] + [(9, _prose(1, 3000)), (8, "a <|endoftext|> “quoted” 12½ don't stop ΟΔΟΣ")]
    token_planes.write_tokens(documents(rows), workdir + "/store", path, 2)
    found = token_planes.read_tokens(spark, workdir + "/store").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], bytes(row["ids"])) == (doc_id, start, array.array("I", ids).tobytes())
        start += len(ids)


def test_rule_measures_match_brute_force(documents):
    rows = [*ODD, (7, "a b c a b c x a b c\na b\n\na b\n#*| !"), (8, "x " * 30), (9, _prose(2, 500))]
    for row in weak_rules.judge(documents(rows)).collect():
        text = dict(rows)[row["doc_id"]] or ""
        words, at = _words(text), defaultdict(list)
        for i in range(len(words) - 2):
            at[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for v in at.values() if len(v) > 1 for i in v for k in range(3)}
        lines = [x for x in text.split("\n") if _words(x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert 0 <= row["quality"] <= 1


def test_varied_words_at_any_length(documents):
    rows = [(1, _prose(1, 400)), (2, _prose(1, 40_000)), (3, "a b c d " * 5000), (4, "")]
    votes = [weak_rules.vote(rule).alias(rule) for rule in ("varied_words", "few_distinct_words")]
    found = {r[0]: tuple(r)[1:] for r in weak_rules.measures(documents(rows)).select("doc_id", *votes).collect()}
    assert found == {1: (1, -1), 2: (1, -1), 3: (-1, 0), 4: (-1, -1)}


def test_mix_reaches_targets_and_repeats_rows(spark, documents):
    docs = documents([(i, "w " * (1 + i % 5)) for i in range(900)], "a")
    docs = docs.union(documents([(1000 + i, "w w") for i in range(50)], "b")).union(documents(ODD, None))
    mixed = mixing.mix(docs).select("document.source", "document.doc_id", "size", "source_size", "target", "copies").collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix(docs).select(
        "document.source", "document.doc_id", "size", "source_size", "target", "copies").collect()))
    target = {r["source"]: r["target"] for r in mixed}
    total = sum(r["size"] for r in mixed)
    assert target["b"] == 300 and sum(target.values()) == pytest.approx(total)
    assert sum(r["size"] * r["copies"] for r in mixed if r["source"] == "a") == pytest.approx(target["a"], rel=0.1)
    repeated = mixing.repeat_documents(mixing.mix(docs))
    assert repeated.columns == docs.columns and repeated.count() == sum(r["copies"] for r in mixed)


def test_leaks_tolerate_changed_words(spark, documents):
    passage = _prose(3, 30).split()
    changed = [("other" if i in (4, 15, 26) else w) for i, w in enumerate(passage)]
    rows = [*ODD, (10, " ".join(["x", *passage, "y"])), (11, "z " * 40 + ", ".join(changed).upper()), (12, _prose(4, 80)),
            (13, " ".join(passage[:6]) + " " + _prose(5, 40))]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.leaks(documents(rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(10, 1), (11, 1)]


def test_language_scores(documents):
    rows = [r for r in ODD if r[0]] + [(20 + i, _prose(i, 200)) for i in range(6)]
    training = [_words((t or "").lower()) + [""] for i, t in rows if i != 25]
    counts = Counter(w for words in training for w in words)
    total, low = sum(counts.values()), 0.5 * (len(counts) + 1)
    for row in ppm.score(documents(rows), F.col("doc_id") != 25).collect():
        words = _words((dict(rows)[row["doc_id"]] or "").lower()) + [""]
        assert row["base_score"] == pytest.approx(sum(log10((counts[w] + 0.5) / (total + low)) for w in words))
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(w in counts for w in words))
        assert row["score"] < 0


def test_language_scores_learn_rare_words(documents, monkeypatch):
    rows = [(i, _prose(i, 300) + f" zyx{i % 3}w") for i in range(8)]
    docs, training = documents([*rows, (None, None)]), F.coalesce(F.col("doc_id"), F.lit(0)) != 5
    grams = ppm._grams([" ".join(_words(t)).encode() for i, t in [*rows, (None, "")] if i != 5])
    keys, counts = ppm.np.unique(grams, return_counts=True)
    trie = ppm.Trie(keys, counts.astype(float), ppm.ORDER)
    wanted = {i: trie.prices(ppm._grams([t.encode()])).sum() for i, t in [*rows, (None, "")]}
    # However few grams are known on every executor, and however small the parts are, all count.
    monkeypatch.setattr(ppm, "MOST_GRAMS", 200)
    monkeypatch.setattr(ppm, "HELD_GRAMS", 50)
    found = {r["doc_id"]: r["score"] for r in ppm.score(docs, training).collect()}
    assert found == pytest.approx(wanted, rel=1e-5)


def test_classifiers_hold_out(spark, documents):
    texts = [(i, _prose(i, 80) + (" grumpf grumpfel" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 4 > 0)) for i in range(200)], "doc_id long, toxic int, quality int")
    docs = documents([*texts, (None, None), (900, "")])
    toxic = toxicity.toxicity(docs, labels, docs.where("doc_id < 200"))
    good = subword_quality.quality(docs, labels)
    rows = docs.select("doc_id", toxic.alias("toxic"), good.alias("good")).collect()
    held = [r for r in rows if r["doc_id"] is not None and 200 <= r["doc_id"] < 400]
    assert sum((r["toxic"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r["toxic"] <= 1 and 0 <= r["good"] <= 1 for r in rows)


def test_url_rules(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    urls = ["http://WWW.Example.com/en/a?b", "https://m.example.com/en/x", "http://shop.com/", "http://com.org/", None, "no url", "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge(pages, rules).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["www.example.com/en/", "example.com/en/", "com/", None, None, None, "com/"]
    assert (found[0]["host"], found[0]["path"], found[0]["verdict"]) == ("www.example.com", "/en/a", "allow")
    assert found[4]["host"] == found[5]["path"] == "" and found[1]["verdict"] == "block"


def test_main_text():
    body = "<h1>Title &amp; more</h1><p>First  <b>bold</b>\nline " + "word " * 30 + "</p><p>Of.</p>"
    page = (f"<html><head><title>T</title></head><nav><ul><li><a href=x>Home</a></ul></nav><div class='ad'>Buy</div>"
            f"<article>{body}</article><div id=comments><p>{'nice ' * 40}</p></div><footer>c</footer>")
    assert main_text.main_text(page) == "Title & more\nFirst bold line " + "word " * 29 + "word\nOf."
    assert [main_text.main_text(x) for x in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]


def test_main_text_keeps_wrappers():
    words = "word " * 29 + "word"
    body = f"<h1>Title</h1><p>{words}</p>"
    for page in (f'<body class="has-sidebar"><div class="content no-sidebar">{body}</div></body>',
                 f'<article class="post comments-open"><div class="article-header"><h1>Title</h1></div><p>{words}</p></article>',
                 f"<body><form action=x><div>{body}</div><div class=comments>{'nice ' * 40}</div></form></body>",
                 f'<p class="ad">Buy{body}',
                 f"<div class=widget><p>Title</p><p>{words}</p></div>",
                 f'<table><tr class=ad><td>Buy<tr><td>Title<tr><td>{words}</table>'):
        assert main_text.main_text(page) == "Title\n" + words
    assert main_text.main_text(f"<p>Title</p><p>{words}</p><div class='cookie-notice'>{words}</div>") == "Title\n" + words


def test_main_text_keeps_short_ends():
    words = "word " * 29 + "word"
    nested = f"<div><h1>Title</h1></div><div><p>{words}</p></div><div><div><p>Short end.</p></div></div><p><a href=x>Source</a></p>"
    assert main_text.main_text(nested) == f"Title\n{words}\nShort end.\nSource"
    assert main_text.main_text(f"<p><a>Home</a></p><nav><a>x</a></nav>{nested}<footer>c</footer><p>Low</p>") == f"Title\n{words}\nShort end.\nSource"
    rows = f"<table><tr><td>{words}</td></tr><tr><td>a</td></tr><tr><td>b</td></tr></table>"
    assert main_text.main_text(rows) == f"{words}\na\nb"


def test_empty_tables(spark, documents):
    none = documents([])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicates.near_duplicates(none), weak_rules.judge(none), mixing.mix(none),
                  decontamination.leaks(none, benchmark), ppm.score(none, F.lit(True)),
                  main_text.extract(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert found.count() == 0
