"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's HTML parser streams tags and text; a page becomes a list of lines,
one for each block element, each with its length of text per tag. Ratios are smoothed
with a Gaussian over neighbouring lines, and lines above one standard deviation are
content. The smallest element that holds all content lines is the page's main region,
and every line in it is kept, short ones too, except those in menus, forms and other parts
that elements or their roles mark. Class names only hint at adverts, reader comments and
the like, as articles and their layout bear such names too: what a page marks with such a
name is left out if it has little text per tag. The same goes for an article's own header, but
for its headings. A form is left out unless it wraps most of the page.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.llm.corpus import read_corpus

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br"
                   .split())
# Elements that are never part of the main text.
SKIPPED = frozenset("aside button canvas dialog footer head header iframe math menu nav "
                    "noscript object script select style svg template textarea title".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar "
                          "navigation search toolbar".split())
# Class names and ids that such parts often have, alone or at either end of a longer name.
_PART = (r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|"
         r"menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|"
         r"replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?")
DOUBTED_NAME = re.compile(rf"(?:{_PART})(?:[-_].*)?|(?!(?:no|has|with|without)[-_]).*[-_](?:{_PART})",
                          re.IGNORECASE)
# Elements that hold article text whatever their names are.
TRUSTED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
# Characters per tag that are enough for running text, on any page.
DENSE = 25
REGIONS = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that leave a page's head open; any other one and any text ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# A start tag of these ends an open paragraph; an item ends the item before it.
ITEMS = frozenset("li dt dd tr td th option".split())
SIGMA = 1.0


class _Element(NamedTuple):
    """An open element. Elements are numbered in page order, so those inside one follow it."""

    tag: str
    number: int
    skip: bool
    block: int              # the nearest block element: itself or one around it
    region: int             # the nearest article or main element, or 0
    form: int               # the nearest form, or 0
    names: tuple[str, ...]  # the nearest names that hint at other parts


class _Line(NamedTuple):
    text: str
    tags: int
    within: _Element


class _Lines(HTMLParser):
    """Collects text, tags and the enclosing element of every block outside skipped parts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.outer: dict[int, int] = {}            # the region around each region
        self.last: dict[int, int] = {}             # the last element inside each closed block
        self.around: dict[int, int] = {}           # the block around each block
        self._open = [_Element("", 0, False, 0, 0, 0, ())]
        self._tags_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = 0
        self._count = 0
        self._skipping = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(_Line(text, self._tags, self._open[-1]))
        self._parts, self._tags = [], 0

    def _close(self, at: int) -> None:
        if any(e.tag not in INLINE for e in self._open[at:]):
            self._end_line()
        for element in self._open[at:]:
            self._skipping -= element.skip
            self._tags_open[element.tag] -= 1
            self.last[element.number] = self._count
        del self._open[at:]

    def _last(self, tags: frozenset[str] | set[str], stops: set[str]) -> int | None:
        if not any(self._tags_open[tag] for tag in tags):
            return None
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag in tags:
                return at
            if self._open[at].tag in stops:
                return None
        return None

    def _end_head(self) -> None:
        at = self._last({"head"}, {"body"})
        if at is not None:
            self._close(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and tag != "head" and self._tags_open["head"]:
            self._end_head()
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            self._tags += 1
            return
        if tag not in INLINE:
            self._end_line()
            at = self._last({"p"}, {"article", "body", "button", "div", "main", "section", "td"})
            if at is not None:
                self._close(at)
            if tag in ITEMS:
                at = self._last({tag} | ({"dt", "dd"} if tag in ("dt", "dd") else set()),
                                {"ul", "ol", "dl", "table", "select"})
                if at is not None:
                    self._close(at)
        self._tags += 1
        self._count += 1
        parent, number = self._open[-1], self._count
        own_header = tag == "header" and parent.region > 0
        skip = tag in SKIPPED and not own_header or tag not in ("html", "body", "main") and any(
            value and name == "role" and value.lower() in SKIPPED_ROLES for name, value in attrs)
        names = () if tag in TRUSTED else tuple(
            part.lower() for name, value in attrs if value and name in ("class", "id")
            for part in value.split() if DOUBTED_NAME.fullmatch(part))
        if own_header:
            names = ("<header>",)
        elif tag in HEADINGS and parent.names == ("<header>",):
            names = ("<heading>",)
        region, block = parent.region, parent.block
        if tag not in INLINE:
            block, self.around[number] = number, parent.block
        if tag in REGIONS and not self._skipping and not skip:
            region, self.outer[number] = number, parent.region
        self._open.append(_Element(tag, number, skip, block, region,
                                   number if tag == "form" else parent.form, names or parent.names))
        self._tags_open[tag] += 1
        self._skipping += skip

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        at = self._last({tag}, set())
        if at is not None:
            self._close(at)

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self._end_head()
        if not self._skipping:
            self._parts.append(data)

    def read(self, html: str) -> _Lines:
        last = html.rfind("<")
        if last > html.rfind(">") and re.match(r"<[/!?a-zA-Z]", html[last:last + 2]):
            html = html[:last]                     # a tag that the end of the page cuts off
        self.feed(html)
        self.close()
        self._end_line()
        self._close(1)
        self.last[0] = self._count
        return self


def smooth(ratios: list[float], sigma: float = SIGMA) -> list[float]:
    """Gaussian smoothing over neighbours; weights at the ends are scaled to sum to 1."""
    reach = math.ceil(3 * sigma)
    kernel = [math.exp(-(k * k) / (2 * sigma * sigma)) for k in range(-reach, reach + 1)]
    smoothed = []
    for i in range(len(ratios)):
        pairs = [(kernel[k + reach], ratios[i + k]) for k in range(-reach, reach + 1)
                 if 0 <= i + k < len(ratios)]
        smoothed.append(sum(w * r for w, r in pairs) / sum(w for w, _ in pairs))
    return smoothed


def _without_small_forms(lines: list[_Line]) -> list[_Line]:
    """Lines outside forms, and those in a form that holds most of the page's text."""
    sizes: Counter[int] = Counter()
    for line in lines:
        sizes[line.within.form] += len(line.text)
    most = sum(sizes.values()) / 2
    return [line for line in lines if line.within.form == 0 or sizes[line.within.form] > most]


def _without_sparse_parts(lines: list[_Line]) -> list[_Line]:
    """Lines except those under names that hint at other parts and mark little text per tag.

    All elements of one name are judged together, so that headings and short paragraphs
    stay where a layout gives each block of an article the same name.
    """
    sums: dict[tuple[str, ...], list[int]] = {}
    for text, tags, within in lines:
        total = sums.setdefault(within.names, [0, 0])
        total[0] += len(text)
        total[1] += tags
    ratio = {names: size / max(tags, 1) for names, (size, tags) in sums.items()}
    whole = sum(size for size, _ in sums.values()) / max(sum(tags for _, tags in sums.values()), 1)
    kept = {names for names in sums if names in ((), ("<heading>",))
            or ratio[names] >= min(DENSE, whole / 2)}
    return [line for line in lines if line.within.names in kept]


def _shared_block(page: _Lines, first: int, last: int) -> int:
    """The innermost block that holds two others, and so all between them."""
    while first and page.last[first] < last:
        first = page.around[first]
    return first


def main_text(html: str | None) -> str:
    """Main text of one page: kept blocks in page order, joined by one space."""
    page = _Lines().read(html or "")
    lines = _without_sparse_parts(_without_small_forms(page.lines))
    if not lines:
        return ""
    smoothed = smooth([len(line.text) / max(line.tags, 1) for line in lines])
    mean = sum(smoothed) / len(smoothed)
    spread = math.sqrt(sum((r - mean) ** 2 for r in smoothed) / len(smoothed))
    threshold = min(spread, max(smoothed))
    content = [line for line, ratio in zip(lines, smoothed) if ratio >= threshold]
    # An article or main element with the most content, else what all content lines share.
    weight: Counter[int] = Counter()
    for line in content:
        weight[line.within.region] += len(line.text)
    for region in sorted(page.outer, reverse=True):        # inner regions count for outer ones
        if page.outer[region]:
            weight[page.outer[region]] += weight[region]
    del weight[0]
    best = max(weight, key=lambda r: (weight[r], r), default=0)
    if not weight[best]:
        blocks = [line.within.block for line in content]
        best = _shared_block(page, min(blocks), max(blocks))
    return " ".join(line.text for line in lines if best <= line.within.number <= page.last[best])


@F.pandas_udf(T.StringType())
def main_text_of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page; other columns are ignored.

    A null or empty page, or one without text outside skipped parts, has the empty text.
    """
    return pages.select("page_id", "url",
                        main_text_of(F.col("html").cast("string")).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every crawled page."""
    return (extract_main_text(read_corpus(spark, data_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))
