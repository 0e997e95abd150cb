"""The main text of web pages, told from the rest by how much text each line has for its tags."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.texts import map_texts

#: Elements that never hold article text.
SKIPPED = frozenset(
    "nav header footer aside form script style noscript template iframe svg select button dialog menu head object canvas".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same kind ends.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements that are a part of an article, however long; those inside them are too.
PARTS = frozenset("address blockquote details dl figure h1 h2 h3 h4 h5 h6 ol pre table ul".split())
#: Tags and roles of the elements that are made to hold articles.
HOLDERS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a page's head holds; any other one ends it, as its end tag may be left out.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: Words of names that mark menus, notices, adverts and reader comments.
MARKS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disclaimer|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget",
    re.IGNORECASE,
)
#: Words that may stand beside them. With any other word, as in "share-price", a name says nothing about the element.
BESIDE = re.compile(
    r"\d*|area|articles?|bar|block|bottom|box|buttons?|container|content|footer|form|global|header|icons?|inner|items?|left|links?|list|main|media|"
    r"mobile|outer|page|panel|posts?|primary|right|secondary|section|site|slot|sticky|text|thread|top|unit|wrap|wrapper",
    re.IGNORECASE,
)
#: Standard deviation of the smoothing, in lines.
SIGMA = 1.0
SPACE = re.compile(r"\s+")


@dataclass
class Line:
    """Text between two block tags, the tags met in it, and the elements around it that can hold an article."""

    path: tuple[int, ...]
    title: bool = False
    parts: list[str] = field(default_factory=list)
    tags: int = 1


def _is_marked(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element is hidden or one of its names says that it is no part of an article.

    The ids of headings are often made from their text, so they don't count.
    """
    names = [n for key in ("class", "role") for n in (attributes.get(key) or "").split()]
    if tag not in HEADINGS:
        names.append(attributes.get("id") or "")
    words = [re.split(r"[\s_-]+", name) for name in names]
    return "hidden" in attributes or any(any(map(MARKS.fullmatch, w)) and all(MARKS.fullmatch(x) or BESIDE.fullmatch(x) for x in w) for w in words)


class Lines(HTMLParser):
    """Collects the lines of a page, without those in elements that never hold article text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []
        self.numbers = 0
        self.holders: set[int] = set()
        self.lines = [Line(())]

    def _skips(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def _break(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line(()))
        around = takewhile(lambda element: element[0] not in PARTS, self.open)
        self.lines[-1].path = tuple(n for name, n, _ in around if name not in SELF_CLOSING and name not in INLINE)
        self.lines[-1].title = any(name == "h1" for name, _, _ in self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self.open.pop()
        if tag in INLINE or tag == "br":
            self.lines[-1].tags += 1
            if tag == "br":
                self.lines[-1].parts.append("\n")
            if tag in VOID or tag in INLINE and not any(k in ("class", "id", "role", "hidden") for k, _ in attrs):
                return
        elif tag in SELF_CLOSING:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                if i >= len(self.open) or self.open[i][0] not in INLINE:
                    break
        if tag in VOID:
            self._break()
            return
        found = dict(attrs)
        marked = _is_marked(tag, found)
        self.numbers += 1
        if tag in HOLDERS or found.get("role") in HOLDERS:
            self.holders.add(self.numbers)
        self.open.append((tag, self.numbers, self._skips() or tag in SKIPPED or (marked and tag not in ("html", "body", "article", "main"))))
        if tag not in INLINE:
            self._break()

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
        if tag not in INLINE:
            self._break()

    def handle_data(self, data: str) -> None:
        if not self._skips():
            self.lines[-1].parts.append(data)


def _threshold(values: np.ndarray) -> float:
    """The cut between two clusters of values: each is nearer to its own mean (two-means)."""
    low, high = values.min(), values.max()
    for _ in range(50):
        cut = (low + high) / 2
        below, above = values[values <= cut], values[values > cut]
        if not len(above) or (below.mean(), above.mean()) == (low, high):
            break
        low, high = below.mean(), above.mean()
    return (low + high) / 2


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one to a line.

    The logarithm of each line's ratio of text to tags is smoothed with a
    Gaussian, and a threshold between the two clusters selects the dense lines.
    The innermost element around all of them is the article, with its short
    lines too. Where most dense text is in elements made to hold articles, only
    that text counts, and such an element is taken whole. Main headings stay
    wherever they are.
    """
    parser = Lines()
    parser.feed(html)
    parser.close()
    lines = [(SPACE.sub(" ", "".join(line.parts)).strip(), line) for line in parser.lines]
    lines = [(text, line) for text, line in lines if text]
    if not lines:
        return ""
    ratios = np.log([len(text) / line.tags for text, line in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    weight = np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    smooth = np.convolve(ratios, kernel)[3:-3] / weight
    dense = [lines[i] for i in np.flatnonzero(smooth >= _threshold(smooth))]
    held = [(text, line) for text, line in dense if not parser.holders.isdisjoint(line.path)]
    if 2 * sum(len(text) for text, _ in held) > sum(len(text) for text, _ in dense):
        dense = held
    paths = [line.path for _, line in dense]
    first, last = min(paths), max(paths)
    region = first[: next((i for i, (a, b) in enumerate(zip(first, last, strict=False)) if a != b), len(first))]
    region = region[: next((i for i, n in enumerate(region, 1) if n in parser.holders), len(region))]
    return "\n".join(text for text, line in lines if line.title or line.path[: len(region)] == region)


def extract_text(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """``keys``, ``text`` and ``n_chars`` (code points) for every page; no text for null or empty html."""

    def extract(sources: list[str]) -> tuple[list[str], list[int]]:
        texts = [main_text(s) for s in sources]
        return texts, [len(t) for t in texts]

    return map_texts(pages, keys, html, "text string, n_chars long", extract)
