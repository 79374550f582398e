"""URL verdicts: rules against a plain version, and what the trees learn where no rule fits."""

from __future__ import annotations

import itertools

import pytest

from freshprice.llm import url_filter

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))


def plain_rule(url):
    """Host, path and longest rule of one URL, by string search."""
    rest = url.partition("://")[2]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, rest = rest[:cut].lower(), rest[cut:]
    path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [r for r, _ in RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules_equal_a_plain_version(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "com", "com.org", "b.net", "net", ""]
    ends = ["", "/", "/en", "/en/", "/en/a?/es/", "/es/x#y", "?/en/", "#/en/", "//en/", "/x://net/es/"]
    urls = ["http://" + host + end for host, end in itertools.product(hosts, ends)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge(pages, RULES).collect()}
    assert found == {i: plain_rule(url) for i, url in enumerate(urls)}


@pytest.fixture()
def spam(spark):
    """Made-up pages: spam has long numbers, whatever its suffix; rules name only some of it."""
    urls = []
    for i in range(60):
        urls += [f"http://shop{i}.com/tea", f"http://a.example.com/en/{i}00000000{i}", f"http://b.net/es/{i}00000000{i}"]
        urls += [f"http://shop{i}.net/tea", f"http://c.org/de/{i}00000000{i}"]
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_a_suffix_with_block_rules_alone_is_not_blocked_as_a_whole(spam):
    verdicts = {r["page_id"]: r["verdict"] for r in url_filter.judge(spam, RULES).where("rule is null").collect()}
    assert {v for i, v in verdicts.items() if i % 5 == 3} == {"allow"}
    assert {v for i, v in verdicts.items() if i % 5 == 4} == {"block"}


def test_accuracy_on_a_rule_that_the_trees_have_not_seen(spam):
    n_urls, right = url_filter.accuracy_without(spam, RULES, "net/es/").first()
    assert n_urls == 60 and right >= 0.8
    assert tuple(url_filter.accuracy_without(spam, RULES, "com/").first()) == (60, None)
    assert tuple(url_filter.accuracy_without(spam, RULES, "www.example.com/en/").first()) == (0, None)


def test_pages_without_rows_or_with_clashing_columns(spark):
    schema = "page_id long, url string, label string, suffix int, found string, features string, host int, of int"
    assert url_filter.judge(spark.createDataFrame([], schema), RULES).count() == 0
    rows = [(1, "http://b.net/es/1", "x", 1, "x", "x", 1, 1)] * 2 + [(2, None, None, None, None, None, None, None)]
    found = url_filter.judge(spark.createDataFrame(rows, schema), RULES).collect()
    assert sorted((r["page_id"], r["host"], r["verdict"]) for r in found) == [(1, "b.net", "block")] * 2 + [(2, "", "allow")]
