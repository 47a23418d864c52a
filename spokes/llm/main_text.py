"""Extract a web page's main text from the distribution of text over its lines.

Markup is stripped so that every block of text becomes a line; menus, forms,
scripts and other parts that their tags or names give away become nothing,
and each part of the page is set off by blank lines.  What is removed from
between the paragraphs of one element doesn't part them.  Outside an article
element, a line that consists of links has no length.  Text lengths are then
summed over sliding windows of lines.  The text surges where the sum leaves
zero and dives where it returns, so a menu without a telling name parts it
too, and the stretch that holds the most text is the article.  At its ends,
lines of links, copyright lines and short lines beside the element that holds
the text are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.session import ship_package

#: Lines of a window; as many blank lines set the parts of a page off.
WINDOW = 3

#: Characters from which on a line beside the article's element counts as text of its own.
LONG = 80

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|textarea|noscript|svg|head|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_SPACE = frozenset("br img td th".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_NEVER_MARKED = _ARTICLE | {"html", "body"}
#: Elements that are no part of an article, and those that are only inside one.
_ASIDE = frozenset("nav aside footer form button select dialog iframe object menu audio video canvas".split())
_HEADER = frozenset(("header",))
#: Elements that divide a page up; a paragraph may also stand in one of its own.
_BOXES = frozenset(("div", "section"))
#: Text elements: their IDs are places to link to and don't say what the text is.
_LINKED = _INLINE | frozenset("h1 h2 h3 h4 h5 h6 p li dt dd blockquote figure figcaption pre table caption tr td th".split())
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Last words of the names of elements that are no part of an article, such as ``site-footer``.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent"
    " notice notices alert comment comments replies respond disqus sidebar menu nav navbar navigation breadcrumb"
    " breadcrumbs footer masthead share sharing social related recommended newsletter subscribe popup modal overlay"
    " pagination pager complementary contentinfo search".split()
)
#: Words that may follow them and only say what sort of box it is or where: ``related-posts``, ``ad-top``.
_SORTS = frozenset(
    "area articles bar block box buttons col column container content group holder icons inner item items left links"
    " list main outer panel posts primary right secondary section slot stories thread tools top bottom unit widget"
    " wrap wrapper".split()
)
#: First words of names that tell how the page is laid out, such as ``has-sidebar``.
_LAYOUT = frozenset("has no with without".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
_COPYRIGHT = re.compile(r"(?:copyright\s*)?(?:©|\(c\))|copyright\s+\d{4}|.*\ball rights reserved\W*\Z", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELLS = frozenset("td th tr tbody tfoot".split())
#: Elements whose end tag may be left out, each with the start tags that end it.
_ENDED_BY = {
    "p": _HEADINGS
    | frozenset(
        "address article aside blockquote details div dl fieldset figcaption figure footer form header hr main menu nav"
        " ol p pre section table ul".split()
    ),
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS - {"td", "th"},
}


def _telling(names: str) -> bool:
    """Whether one of an element's names says that it is no part of an article.

    As in any compound, the last word says what it is: a ``share-bar`` shares,
    a ``share-price`` is a price.
    """
    for name in names.split():
        words = [w.lower() for w in _WORD.findall(name)]
        while words and words[-1] in _SORTS:
            words.pop()
        if words and words[-1] in _MARKS and words[0] not in _LAYOUT:
            return True
    return False


def _marked(name: str, attributes: str, in_article: int) -> bool:
    """Whether an element's attributes hide it or name it as no part of an article."""
    for found in _ATTRIBUTE.finditer(attributes):
        key, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if key == "id":
            marked = name not in _LINKED and not (in_article and name == "section") and _telling(value)
        elif key in ("class", "role"):
            marked = _telling(value)
        elif key == "style":
            marked = _NOT_SHOWN.search(value)
        else:
            marked = key == "hidden" or (key == "aria-hidden" and value.strip().lower() == "true")
        if marked:
            return True
    return False


class Line(NamedTuple):
    """A block of text; ``home`` is the smallest element that holds other lines too."""

    text: str
    length: int
    home: int
    heading: bool = False


#: The home of all lines inside an article element.
_IN_ARTICLE = -1


@dataclass
class _Part:
    """Lines between two removed parts of a page, each with the number of the element around it."""

    apart: bool
    lines: list[Line] = field(default_factory=list)


class _Skipped:
    """An element that is passed over, up to where HTML says that it ends."""

    def __init__(self, name: str) -> None:
        self._inline = name in _INLINE
        self._open = [name]

    def ends_before(self, name: str, ends: bool, around: Counter[str]) -> bool:
        """Take in one more tag; whether the element had ended before it."""
        if ends:
            if name in self._open:
                while self._open.pop() != name:
                    pass
                return False
            return name not in _INLINE and around[name] > 0 and (name != "p" or self._inline)
        while self._open and name in _ENDED_BY.get(self._open[-1], ()):
            self._open.pop()
        if self._open and name not in _VOID and (name not in _INLINE or name == self._open[0]):
            self._open.append(name)
        return not self._open

    def ended(self) -> bool:
        return not self._open


def page_lines(html: str) -> list[Line]:
    """The page's text, one line per block, with blank lines between its parts."""
    parts, block, unlinked = [_Part(apart=True)], [], []
    at, in_article, in_link, heading = 0, 0, False, False
    skipped: _Skipped | None = None
    around: Counter[str] = Counter()
    parents, names, box, opened = [0], [""], 0, dict.fromkeys(_BOXES, 0)

    def add(text: str) -> None:
        block.append(text)
        if not in_link:
            unlinked.append(text)

    def close() -> None:
        text = " ".join(unescape("".join(block)).split())
        if text:
            own = len(unlinked) == len(block) or heading or any(map(str.isalnum, unescape("".join(unlinked))))
            length = len(text) if own or in_article else 0
            parts[-1].lines.append(Line(text, length, _IN_ARTICLE if in_article else box, heading))
        block.clear()
        unlinked.clear()

    def set_off(apart: bool) -> None:
        if parts[-1].lines:
            parts.append(_Part(apart))
        parts[-1].apart |= apart

    for tag in _TAG.finditer(html):
        if not skipped and at < tag.start():
            add(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        ends, attributes = tag[2] == "/", tag[4]
        if skipped:
            if not skipped.ends_before(name, ends, around):
                skipped = None if skipped.ended() else skipped
                continue
            skipped = None
        marked = attributes and name not in _NEVER_MARKED and _marked(name, attributes, in_article)
        if not ends and name not in _VOID and (marked or name in _ASIDE or (name in _HEADER and not in_article)):
            skipped = _Skipped(name)
            if name not in _INLINE:
                close()
                if not in_article:
                    set_off(apart=False)
            continue
        if name in _INLINE:
            if name == "a":
                in_link = not ends and "href" in attributes.lower()
            continue
        if name not in _VOID:
            around[name] += -1 if ends else 1
        if name in _SPACE:
            add(" ")
            continue
        close()
        heading = name in _HEADINGS and not ends
        if name in _ARTICLE:
            in_article = max(0, in_article + (-1 if ends else 1))
            set_off(apart=True)
        elif name in _BOXES and not ends:
            parents.append(box)
            names.append(name)
            box = len(parents) - 1
            opened[name] += 1
        elif opened.get(name):
            closed = ""
            while closed != name:
                closed, box = names[box], parents[box]
                opened[closed] -= 1
    if not skipped:
        add(html[at:])
    close()
    return _joined(parts, parents)


def _joined(parts: list[_Part], parents: list[int]) -> list[Line]:
    """The lines of all parts, with blank lines between those that share no element.

    A line belongs to the smallest element that holds other lines too, so a
    paragraph in an element of its own belongs to the one around it.  Elements
    that hold all lines of the page outside articles count as the page, 0.
    """
    inside = [line.home for part in parts for line in part.lines if line.home != _IN_ARTICLE]
    held = np.bincount(inside, minlength=len(parents)).tolist()
    for box in range(len(parents) - 1, 0, -1):
        held[parents[box]] += held[box]
    home = [0] * len(parents)
    for box in range(1, len(parents)):
        home[box] = (box if held[box] < held[0] else 0) if held[box] > 1 else home[parents[box]]
    lines, before = [], set()
    for part in parts:
        found = [line if line.home == _IN_ARTICLE else line._replace(home=home[line.home]) for line in part.lines]
        homes = {line.home for line in found}
        if part.apart or not homes & before:
            lines.extend([Line("", 0, 0)] * WINDOW)
            before = set()
        before |= homes
        lines.extend(found)
    return lines


def main_lines(lines: list[Line]) -> list[str]:
    """The lines between the surge and the dive that enclose the most text, without what only adjoins it."""
    lengths = np.array([line.length for line in lines], np.int64)
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))[WINDOW - 1 :] if len(lengths) else lengths
    turns = np.flatnonzero(np.diff(sums > 0, prepend=False, append=False))
    stretches = list(zip(turns[0::2], turns[1::2]))
    if not stretches:
        return []
    surge, dive = max(stretches, key=lambda s: lengths[s[0] : s[1]].sum())
    found = [line for line in lines[surge:dive] if line.text]
    text = Counter[int]()
    for line in found:
        text[line.home] += line.length
    home = max(text, key=text.__getitem__)

    def adjoins(line: Line) -> bool:
        beside = line.home == 0 != home and line.length < LONG and not line.heading
        return line.home != _IN_ARTICLE and (not line.length or beside or bool(_COPYRIGHT.match(line.text)))

    first, last = 0, len(found)
    while first < last and adjoins(found[first]):
        first += 1
    while first < last and adjoins(found[last - 1]):
        last -= 1
    return [line.text for line in found[first:last]]


def _extract(html: pa.Array) -> pa.Array:
    return pa.array(["\n".join(main_lines(page_lines(h or ""))) for h in html.to_pylist()], pa.string())


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: each page's main text, its blocks joined by line breaks.

    A page without text, an empty one or NULL gives an empty text.
    """
    ship_package(pages.sparkSession)
    extract = F.arrow_udf(_extract, "string").asNondeterministic()
    found = pages.select("page_id", "url", extract("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
