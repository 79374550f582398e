"""Main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text never belongs to an article.
DROPPED = frozenset(
    "head title style script noscript template nav header footer aside form button select option "
    "textarea label iframe object svg canvas menu dialog".split()
)
# Names in class, id or role that mark a block as something other than the article.  A compound name
# marks one by its first or last part, as in "comment-list" and "site-header".
MARKS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo sidebar comment comments reply "
    "replies discussion disqus cookie cookies consent notice notices banner menu nav navbar navigation "
    "breadcrumb breadcrumbs header footer related share sharing social newsletter subscribe popup "
    "modal widget complementary contentinfo search".split()
)
# First parts of compound names that only say how a block is laid out, and those of an article's own
# header or footer.
LAYOUT = frozenset("has no not with without is".split())
OWN = frozenset("article post entry content story".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Elements that are never left out as a whole, whatever their names.
KEPT = frozenset("html body main article".split())
# Left-out elements that may stand between an article and other text; adverts, share boxes and the
# like may also stand within it.
APART = frozenset("head nav header footer menu dialog".split())
INSETS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo widget share sharing social related "
    "newsletter subscribe".split()
)
# Lines summed in a block, and the letters in one that mark a surge.
WINDOW = 3
SURGE = 60

# Start tags that end an open element: which ones, and the elements beyond which they don't reach.
_TABLES = frozenset("table html".split())
_CELLS = frozenset("td th caption table button object template html".split())
_ENDS = {
    "li": (frozenset(["li"]), _CELLS | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), _CELLS | {"dl"})),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), _TABLES | {"tr"})),
    "tr": (frozenset(["tr"]), _TABLES),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(["tbody", "thead", "tfoot"]), _TABLES)),
}
# Elements whose end tag may be left out.
_OPTIONAL = frozenset("p li dt dd td th tr tbody thead tfoot option".split())
_NO_P_END = frozenset("html body caption center dd dt figcaption li summary tbody td tfoot th thead tr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*)>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _marks(attributes: str) -> set[str]:
    """The marks among an element's names."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split()
    found = set()
    for name in names:
        parts = [name] if name in MARKS else re.split("[_-]+", name)
        if parts[0] in MARKS:
            found.add(parts[0])
        elif parts[-1] in MARKS and parts[0] not in LAYOUT:
            if parts[0] not in OWN or parts[-1] not in ("header", "footer"):
                found.add(parts[-1])
    return found


def _ends(tags: list[re.Match]) -> dict[int, int]:
    """For every start tag whose element ends, the place of the tag that ends it.

    Elements that are left open, other than those that may be, have no end.
    """
    ends: dict[int, int] = {}
    stack: list[tuple[str, int]] = []
    opened: Counter = Counter()

    def close(names: frozenset, limits: frozenset, at: int) -> None:
        if not any(opened[name] for name in names):
            return
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in names:
                for name, start in stack[depth:]:
                    opened[name] -= 1
                    if name in _OPTIONAL:
                        ends[start] = at
                ends[stack[depth][1]] = at
                del stack[depth:]
                return
            if stack[depth][0] in limits:
                return

    for at, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if not name or name in VOID - {"hr"}:
            continue
        if tag[2]:
            inline = name not in BLOCKS and name not in DROPPED
            limits = BLOCKS if inline else _TABLES if name in _CELLS or name in _ENDS else _CELLS
            close(frozenset([name]), limits, at)
            continue
        if name in BLOCKS and name not in _NO_P_END:
            close(frozenset(["p"]), _CELLS, at)
        if name in _ENDS:
            close(*_ENDS[name], at)
        if name != "hr" and not tag[4].endswith("/"):
            stack.append((name, at))
            opened[name] += 1
    return ends


def _skipped(page: str, tags: list[re.Match]) -> dict[int, tuple[int, bool]]:
    """Start tags of the elements to leave out: the tag that ends each, and whether it keeps texts apart.

    A form or marked element is a wrapper, and stays, if it holds the page's main element or all its
    main headings, or nine tenths of the text while the rest is too short for a surge.
    """
    ends = _ends(tags)
    starts = [(at, tag[3].lower()) for at, tag in enumerate(tags) if tag[3] and not tag[2] and at in ends]
    # Letters before each tag, without those in elements that are always left out.
    letters, until = [0], 0
    for at, tag in enumerate(tags):
        text = page[tags[at - 1].end() if at else 0 : tag.start()] if at > until or not until else ""
        letters.append(letters[-1] + len(text.strip()))
        name = (tag[3] or "").lower()
        if at >= until and at in ends and not tag[2] and name in DROPPED and name != "form":
            until = ends[at]
    total = letters[-1] + len(page[tags[-1].end() :].strip()) if tags else 0
    cores = [[at for at, name in starts if name == core] for core in ("main", "h1")]

    def wraps(at: int) -> bool:
        inside = letters[ends[at] + 1] - letters[at + 1]
        most = total - inside < min(SURGE, total / 10)
        return most or any(core and at < core[0] and core[-1] < ends[at] for core in cores)

    found = {}
    for at, name in starts:
        if name in KEPT:
            continue
        marks = _marks(tags[at][4]) if tags[at][4] else set()
        always = name in DROPPED and name != "form"
        if always or ((marks or name == "form") and not wraps(at)):
            found[at] = ends[at], name in APART or not marks <= INSETS
    return found


def lines(page: str) -> list[tuple[str, int]]:
    """The page's blocks with text, in order: text, and its length without link text.

    An empty line stands where a left-out element keeps texts apart, which none does within an article.
    """
    tags = list(_MARKUP.finditer(page))
    skipped = _skipped(page, tags)
    found: list[tuple[str, int]] = []
    parts: list[str] = []
    linked = in_link = in_article = at = until = 0
    # Lines up to the last title; a menu right below it doesn't part it from its article.
    titled = -1

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, max(0, len(text) - linked)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    for place, tag in enumerate(tags):
        if place < until:
            continue
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if place in skipped:
            end_line()
            until, apart = skipped[place]
            at = tags[until].start()
            if apart and not in_article and len(found) != titled:
                found.append(("", 0))
        elif name in BLOCKS:
            end_line()
            in_link = 0
            if name == "h1" and tag[2]:
                titled = len(found)
            if name in ("article", "main"):
                in_article = max(0, in_article + (-1 if tag[2] else 1))
        elif name == "a":
            in_link = 0 if tag[2] else 1
        elif name == "br":
            add(" ")
    add(page[at:])
    end_line()
    return found


def main_text(page: str | None) -> str:
    """Text from the first surge to the last dive of the page's lines, one line per block.

    A line block is the length of ``WINDOW`` neighbouring lines together.  A stretch of lines between
    left-out elements counts if one of its blocks reaches ``SURGE`` letters, or if none on the page
    does and it has the largest.  A page whose text is all links keeps it.
    """
    stretches: list[list[tuple[str, int]]] = [[]]
    for line in lines(page or ""):
        if line[0]:
            stretches[-1].append(line)
        else:
            stretches.append([])
    largest = [
        max((sum(weight for _, weight in part[i : i + WINDOW]) for i in range(len(part))), default=0)
        for part in stretches
    ]
    surge = min(SURGE, max(largest))
    if not surge:
        return "\n".join(text for part in stretches for text, _ in part)
    counted = [i for i, size in enumerate(largest) if size >= surge]
    return "\n".join(text for part in stretches[counted[0] : counted[-1] + 1] for text, _ in part)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    The text leaves out menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments.  A null or empty page, or one without text, has an empty text.  Repeated
    rows are all returned; columns other than ``page_id``, ``url`` and ``html`` aren't read.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": part["html"].map(main_text)})

    wanted = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return wanted.mapInPandas(run, "page_id bigint, url string, text string")
