"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser streams a page's events.  Text between block
tags forms lines.  Each line's text-to-tag ratio is smoothed with a Gaussian,
and page regions that hold a line above the spread of these ratios are content.
So is what lies between such regions, short lines included, unless it is links.
Within an article every line is content but for lists of links below that spread.
Regions that the markup names as menus, notices and the like never compete.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.columns import with_computed

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
REGIONS = frozenset("article body div main section table td".split())
NO_CONTENT = frozenset(
    "aside button datalist dialog footer form head iframe math menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Words in a class, id or role that mark a region beside the main text.
BESIDE = re.compile(
    r"(?<![^\s_-])(?:ad|ads|advert\w*|adsense|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|"
    r"gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notices|pagination|popup|promo\w*|"
    r"related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?![^\s_-])",
    re.IGNORECASE,
)
#: Elements that may lack an end tag, the start tags that end them, and the elements that such a tag has no effect beyond.
IMPLIED_ENDS = [
    ({"p"}, BLOCKS, {"button", "object"}),
    ({"li"}, {"li"}, {"menu", "ol", "table", "ul"}),
    ({"dd", "dt"}, {"dd", "dt"}, {"dl", "table"}),
    ({"td", "th"}, {"tbody", "td", "tfoot", "th", "thead", "tr"}, {"table"}),
    ({"tr"}, {"tbody", "tfoot", "thead", "tr"}, {"table"}),
    ({"option"}, {"option"}, {"datalist", "select"}),
]
#: So many lines of links in a row are a list of links.
LINK_LIST = 3
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Page(HTMLParser):
    """Collects lines as (region, text, number of tags, characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str, int, int]] = []
        # Tag, is it beside the main text, region, and the open element that each of IMPLIED_ENDS would end (or -1).
        self.open: list[tuple[str, bool, int, tuple[int, ...]]] = []
        self.articles: set[int] = set()
        self.regions = 0
        self.text: list[str] = []
        self.tags = 0
        self.links = 0  # open ones
        self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.open[-1][2] if self.open else 0, text, self.tags, self.linked))
        self.text, self.tags, self.linked = [], 0, 0

    def close_from(self, i: int) -> None:
        self.links -= sum(x[0] == "a" for x in self.open[i:])
        del self.open[i:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_line()
        for i, (_, enders, _) in enumerate(IMPLIED_ENDS):
            if tag in enders and self.open and self.open[-1][3][i] >= 0:
                self.close_from(self.open[-1][3][i])
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, beside, region, ends = self.open[-1] if self.open else ("", False, 0, (-1,) * len(IMPLIED_ENDS))
        within = region in self.articles
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        beside = beside or tag in NO_CONTENT or tag == "header" and not within or any(k == "hidden" for k, _ in attrs)
        beside = beside or tag not in ("html", "body", "article", "main") and any(
            not (within and word.lower() == "header") for word in BESIDE.findall(named)  # an article's header has its title
        )
        if tag in REGIONS and not within and not beside:
            self.regions += 1
            region = self.regions
            if tag in ("article", "main"):
                self.articles.add(region)
        ends = tuple(
            len(self.open) if tag in elements else -1 if tag in borders else end
            for end, (elements, _, borders) in zip(ends, IMPLIED_ENDS)
        )
        self.open.append((tag, beside, region, ends))
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)
            if self.links:
                self.linked += len("".join(data.split()))


def main_text(html: str) -> str:
    """The main text of a page: its blocks in order, each on a line with single spaces."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    lines = [x for x in page.lines if x[0] in page.articles] or page.lines
    if not lines:
        return ""
    ratios = np.array([len(text) / (1 + tags) for _, text, tags, _ in lines])
    padded = np.pad(ratios, 2, mode="edge")
    smooth = np.convolve(padded, SMOOTHING / SMOOTHING.sum(), mode="valid")
    limit = min(smooth.std(), smooth.max())
    content = {line[0] for line, ratio in zip(lines, smooth) if ratio >= limit}
    within = [i for i, line in enumerate(lines) if line[0] in content]
    listed = set()
    for low_links, run in groupby(range(len(lines)), lambda i: smooth[i] < limit and 2 * lines[i][3] >= len(lines[i][1])):
        run = list(run)
        if low_links and len(run) >= LINK_LIST:
            listed.update(run)
    return "\n".join(
        text for i, (region, text, _, linked) in enumerate(lines)
        if i not in listed and (region in content or within[0] < i < within[-1] and 2 * linked < len(text))
    )


def extract(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page; '' for a null or a page without text."""

    def texts(pages: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(html or "") for html in pages.to_pylist()], pa.string())]

    return with_computed(pages, column, "text string", texts)
