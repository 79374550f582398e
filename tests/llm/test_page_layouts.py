"""Main text of common page layouts, and leaks of benchmark items of every length."""

from __future__ import annotations

import time
from itertools import combinations

import pytest

from freshprice.llm import decontamination
from freshprice.llm.main_text import main_text

LONG = "word " * 29 + "word"
OTHER = "other " * 40


@pytest.mark.parametrize("name", [
    "comments-section", "comment-body", "comment-list", "disqus_thread", "sidebar-left", "ad-container", "cookie-bar",
    "newsletter-signup", "site-header",
])
def test_compound_names_mark_what_is_no_article(name):
    page = f'<body><div class="{name}"><p>{OTHER}</p></div><div><h1>Title</h1><p>{LONG}</p></div><div id="{name}"><p>{OTHER}</p></div></body>'
    assert main_text(page) == f"Title\n{LONG}"


@pytest.mark.parametrize("page, text", [
    (f"<h1>Title</h1><nav><a>Home</a></nav><p>{LONG}</p>", f"Title\n{LONG}"),
    (f"<p>{LONG}</p><div class=share>Share</div><p>Short end.</p>", f"{LONG}\nShort end."),
    (f"<p>{LONG}</p><aside>More</aside><p>Short end.</p><footer>f</footer><p>Low</p>", f"{LONG}\nShort end."),
    (f"<p><a href=x>{LONG}</a></p>", LONG),
    (f'<div class="entry-header"><h1>Title</h1></div><div class="no-sidebar"><p>{LONG}</p></div>', f"Title\n{LONG}"),
])
def test_short_ends_stay_with_their_article(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("broken", ["<a ", "<!", "<script ", "<a x='", '<a "', "<p", "<a ' <b \""])
def test_unclosed_tags_take_little_time(broken):
    began = time.process_time()
    main_text(f"<p>{LONG}</p>" + broken * (1_000_000 // len(broken)))
    assert time.process_time() - began < 2


def test_no_allowed_change_hides_a_leak(spark, documents):
    items, rows, want = [], [(1, "no item at all")], set()
    for n in range(1, 21):
        words = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(words)))
        span = min(n, decontamination.SPAN)
        changes = span * (100 - decontamination.EQUAL_PERCENT) // 100 if n >= decontamination.TOLERANT else 0
        for changed in combinations(range(span), changes):
            # Only the first words of a longer item are in the text.
            text = ["new" if i in changed else word for i, word in enumerate(words[:span])]
            rows.append((len(rows) + 1, " ".join(["before", *text, "after"])))
            want.add((len(rows), n))
    found = decontamination.leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want
