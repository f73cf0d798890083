"""Main text of web pages.

The page is read as a stream of parser events into lines of text, one for each block. The
ratio of text to tags, smoothed over neighbouring lines, tells prose from link lists; the
element that holds the dense lines is the content region.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text runs on in the surrounding line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text, and those that only do inside an article.
DROPPED = frozenset(
    "head script style noscript template svg math iframe object canvas button select textarea dialog menu nav "
    "footer aside".split())
PAGE_PARTS = frozenset(["header"])
#: Words in class, id or role that mark such parts in other elements.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo related search share "
    "sharing sidebar social sponsor sponsored subscribe complementary contentinfo alert".split())
ARTICLE = frozenset(["article", "main"])
#: Words that mark nothing inside an article if they stand in the id of one of these
#: elements: ids of headings and sections name their subject. Comments stay out.
NAMED = frozenset("section h1 h2 h3 h4 h5 h6".split())
COMMENTS = frozenset("comment comments disqus".split())
#: Elements that can be a content region.
REGIONS = ARTICLE | frozenset("body div section td center html".split())
#: An end tag closes open elements up to its own, but not beyond one of these.
SCOPES = frozenset("article main body div section table td th li ul ol nav footer aside header form html".split())
#: Start tags that end an open element of the kind listed.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
SPACES = re.compile(r"\s+")


class _Element:
    __slots__ = ("tag", "parent", "dropped", "depth", "in_article", "block", "form", "weight", "kept")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.depth = parent.depth + 1 if parent else 0
        self.in_article = tag in ARTICLE or bool(parent and parent.in_article)
        self.block = parent.block if parent and tag in INLINE else self
        # The outermost form around it, and characters of text in it.
        self.form = parent.form if parent and parent.form else self if tag == "form" else None
        self.weight, self.kept = 0, False


class _Lines(HTMLParser):
    """Text of each line with its element and the number of tags in it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = _Element("html", None, False)
        self.elements = [self.open]
        self.n_open = Counter({"html": 1})
        self.lines: list[tuple[str, _Element, int]] = []
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := SPACES.sub(" ", "".join(self.parts)).strip():
            self.lines.append((text, self.open.block, self.tags))
        self.parts, self.tags = [], 0

    def _marked(self, tag: str, name: str, value: str) -> bool:
        """Whether a class, id or role names a part of the page other than its text."""
        words = MARKS.intersection(re.split(r"[^a-z]+", value.lower()))
        if self.open.in_article:
            words -= PAGE_PARTS
            if name == "id" and tag in NAMED:
                words &= COMMENTS
        return bool(words)

    def handle_starttag(self, tag, attrs) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_line()
            self._close(ENDS.get(tag, ()) if tag in ENDS else {"p"})
        self.tags += 1
        if tag in VOID:
            return
        dropped = self.open.dropped or tag in DROPPED or tag in PAGE_PARTS and not self.open.in_article
        if not dropped and attrs and tag not in ("html", "body") and tag not in ARTICLE:
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    dropped |= self._marked(tag, name, value)
                dropped |= name == "hidden" or name == "style" and "display:none" in (value or "").replace(" ", "")
        self.open = _Element(tag, self.open, dropped)
        self.elements.append(self.open)
        self.n_open[tag] += 1

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def _leave(self, element: _Element) -> None:
        """End an open element and all those in it."""
        while self.open is not element.parent:
            self.n_open[self.open.tag] -= 1
            self.open = self.open.parent

    def _close(self, tags) -> None:
        """End the nearest open element of these tags in the current scope, if any."""
        if not any(self.n_open[t] for t in tags):
            return
        at = self.open
        while at.parent and at.tag not in tags:
            if at.tag in SCOPES:
                return
            at = at.parent
        if at.parent:
            self._leave(at)

    def handle_endtag(self, tag) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if not self.n_open[tag]:
            return
        at = self.open
        while at.parent and at.tag != tag:
            if at.tag in SCOPES and tag not in SCOPES:
                return  # a stray end tag inside another block
            at = at.parent
        if at.parent:
            self._leave(at)

    def handle_data(self, data) -> None:
        if not self.open.dropped:
            self.parts.append(data)


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, joined by one space.

    Character references are decoded and white space becomes one space. Menus, headers,
    footers, sidebars, notices, adverts, forms and comments are left out. Null, empty and
    textless pages give an empty string.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    # A form is left out, unless most of the page is in it.
    in_forms = Counter()
    for text, element, _ in page.lines:
        in_forms[element.form] += len(text)
    most = in_forms.total() / 2
    lines = [x for x in page.lines if not x[1].form or in_forms[x[1].form] > most]
    if not lines:
        return ""
    # Density of each line over its neighbours. Prose of any length has at least a quarter of
    # the greatest density; lists of links and the like have far less. Titles belong to it.
    ratio = np.array([len(text) / max(tags, 1) for text, _, tags in lines])
    weight = np.convolve(np.ones(len(ratio)), SMOOTHING)[2:-2]
    smooth = np.convolve(ratio, SMOOTHING)[2:-2] / weight
    for (text, element, _), dense in zip(lines, smooth >= np.minimum(smooth.mean(), smooth.max() / 4)):
        element.weight += len(text) if dense or element.tag == "h1" else 0
    for element in reversed(page.elements[1:]):
        element.parent.weight += element.weight
    # The region is every outermost article with dense text, if most of it is in articles;
    # otherwise the innermost element that holds all of it.
    total = page.elements[0].weight
    articles = [e for e in page.elements if e.tag in ARTICLE and e.weight and not (e.parent and e.parent.in_article)]
    if sum(e.weight for e in articles) <= total / 2:
        articles = [max((e for e in page.elements if e.tag in REGIONS and e.weight == total), key=lambda e: e.depth)]
    for element in articles:
        element.kept = True
    for element in page.elements[1:]:
        element.kept |= element.parent.kept
    return " ".join(text for text, element, _ in lines if element.kept)


def extracted(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, its main text.

    Other columns stay as they are, but for one named ``text``, which is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], texts], [*kept, "text"])

    schema = pages.select(*kept).schema.add("text", "string")
    return pages.select(*kept, html).mapInArrow(extract, schema)
