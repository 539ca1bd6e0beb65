"""Find the main text of web pages from the distribution of text over lines.

Markup is stripped so that every block of the page becomes one line. Text
lengths are summed over a window of lines sliding down the page. The article
begins where the sum first surges and ends where it last dives, and all lines
between stay, short and linked ones too. Boilerplate that the markup names
(menus, footers, forms, adverts, comments and so on) never becomes a line.
Where the page marks its article and most text is inside, only those lines
weigh anything, their links included.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines whose text lengths are summed.
WINDOW = 3
# Characters in a window at which text surges.
SURGE = 120

# Elements whose content is never article text.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button datalist dialog footer form head iframe menu nav noscript object select svg"
    " template textarea".split()
)
# Words in class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies disqus footer gdpr login menu"
    " modal nav navbar navigation newsletter notice notices notification popup promo promotion"
    " related replies reply respond search share sharing sidebar signup skip social sponsor"
    " sponsored subscribe toolbar widget".split()
)
# Words that stand beside those without giving them another meaning: a
# "share-buttons" element holds buttons, a "share-price" element a price.
NEUTRAL_WORDS = frozenset(
    "area articles bar block body bottom box button buttons center column container content"
    " footer form global group header holder icons inner item items left link links list main"
    " media module outer page panel post posts primary right row secondary section site slot"
    " stories thread top unit wrap wrapper".split()
)
# Elements that end where an element of one of these names begins beside them.
# A paragraph ends where any block begins.
ENDED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Elements that run on within a line.
INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in BOILERPLATE_ELEMENTS or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    marks = " ".join("".join(m) for m in _MARKS.findall(attributes)).lower().split()
    for mark in marks:
        words = set(_WORD.findall(mark))
        # "has-sidebar" and the like describe what stands beside the element:
        # they hold a word that is neither boilerplate nor neutral.
        if words & BOILERPLATE_WORDS and words <= BOILERPLATE_WORDS | NEUTRAL_WORDS:
            return True
    return False


def page_lines(page: str) -> Iterator[tuple[str, int, bool]]:
    """Lines of a page: text, characters of it in links, inside an article?

    An element without an end tag ends with the element around it.
    """
    parts: list[str] = []
    linked = links = 0
    blocks: list[str] = []
    is_open: Counter[str] = Counter()
    # Number of open blocks with the skipped one, and a skipped inline element.
    skipped = 0
    hidden, depth = "", 0
    at = 0

    def close() -> None:
        is_open[blocks.pop()] -= 1

    def line() -> tuple[str, int, bool]:
        inside = is_open["article"] + is_open["main"] > 0
        return " ".join(html.unescape("".join(parts)).split()), linked, inside

    for tag in _MARKUP.finditer(page):
        if not skipped and not hidden and tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * (links > 0)
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        opens = not tag["end"]
        if name in INLINE_ELEMENTS:
            if hidden == name:
                depth += 1 if opens else -1
                hidden = hidden if depth else ""
            elif name == "a":
                links = int(opens)
            if opens and not hidden and tag["attributes"] and name not in EMPTY_ELEMENTS:
                if _is_boilerplate(name, tag["attributes"], True):
                    hidden, depth = name, 1
            continue
        hidden = ""
        if parts:
            yield line()
            parts, linked = [], 0
        if name in EMPTY_ELEMENTS:
            continue
        if opens:
            while blocks and (blocks[-1] == "p" or name in ENDED_BY.get(blocks[-1], ())):
                close()
        elif is_open[name]:
            while blocks[-1] != name:
                close()
            close()
        if len(blocks) < skipped:
            skipped = 0
        if opens:
            in_article = is_open["article"] + is_open["main"] > 0
            blocks.append(name)
            is_open[name] += 1
            if not skipped and _is_boilerplate(name, tag["attributes"], in_article):
                skipped = len(blocks)
    if not skipped and not hidden:
        parts.append(page[at:])
    yield line()


def _weights(lines: list[tuple[str, int, bool]]) -> list[int]:
    """What each line adds to its windows: its characters outside links.

    Teasers are marked as articles too, so the mark counts only where it holds
    at least half of the text. Then lines outside weigh nothing.
    """
    own = [max(0, len(text) - linked) for text, linked, _ in lines]
    marked = sum(len(text) for text, _, inside in lines if inside)
    if marked and marked >= sum(n for n, (_, _, inside) in zip(own, lines) if not inside):
        return [len(text) * inside for text, _, inside in lines]
    return own


def article_span(weights: list[int]) -> tuple[int, int]:
    """First line of the article and the one after its last.

    From the first and the last window that surge, the article reaches on to
    where a whole window weighs nothing.
    """
    sums = [0, *accumulate(weights)]
    windows = [b - a for a, b in zip(sums, sums[WINDOW:] or sums[-1:])]
    # On a page of little text the fullest window is the surge.
    surge = min(SURGE, max(windows))
    if not surge:
        return 0, 0
    surging = [i for i, window in enumerate(windows) if window >= surge]
    first, last = surging[0], surging[-1]
    while first and windows[first - 1]:
        first -= 1
    while last + 1 < len(windows) and windows[last + 1]:
        last += 1
    heavy = [i for i in range(first, min(last + WINDOW, len(weights))) if weights[i]]
    return heavy[0], heavy[-1] + 1


def main_text(page: str | None) -> str:
    """The article of a page, its lines joined by one space; "" without one."""
    lines = [line for line in page_lines(page or "") if line[0]]
    begin, end = article_span(_weights(lines))
    return " ".join(text for text, _, _ in lines[begin:end])


def extract_main_text(pages: DataFrame, column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``column`` as ``name``.

    Null and empty pages give an empty text. Other columns pass through; one
    already called ``name`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    return pages.withColumn(name, extract(F.col(column)))
