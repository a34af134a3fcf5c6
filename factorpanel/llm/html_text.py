"""The main text of web pages, from the ratio of text to tags along the page.

The events of the standard library's parser give the lines of a page: its blocks of
text, each with the tags met in it. The ratio of text to tags is high in an article and
low in what surrounds it. Gaussian smoothing evens it out, so that a short paragraph
between long ones stays high, and the lines above a threshold are clusters that show
which regions of the page hold the article. A region is an outermost article or main
element. All blocks of these regions are the text, without parts that are something else
by their tag, role or class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Elements that are never part of an article.
OTHER_TAGS = frozenset("""head script style noscript template svg iframe object canvas nav footer aside form
button select textarea menu dialog""".split())
#: Words in a class, id or role that mark navigation, notices, adverts, comments and the like.
OTHER_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent notice notices alert
popup modal overlay newsletter subscribe subscription signup login search share sharing social related recommended
comment comments disqus respond reply replies pagination pager complementary contentinfo hidden""".split())
#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 header hgroup ul ol li dl dt dd table
caption thead tbody tfoot tr td th blockquote pre figure figcaption address details summary hr fieldset legend
""".split()) | OTHER_TAGS
REGION_TAGS = frozenset(["article", "main"])
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that such a start tag closes when they were left open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Lines(HTMLParser):
    """Collects (text, tags met in it, region) for every block outside the other parts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, whether it is another part, its region
        self.regions = 0
        self.text: list[str] = []
        self.tags = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't used, and counting them takes time."""
        return j

    def _end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0))
        self.text, self.tags = [], 0

    def _close(self, tags: set[str], within: frozenset[str] | set[str]) -> None:
        """Closes the innermost open element of ``tags``, unless one of ``within`` lies between."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self._close({"p"}, BLOCK_TAGS - {"p"})
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], {"ul", "ol", "dl", "table", "select"})
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS:
            return
        other, region = self.open[-1][1:] if self.open else (False, 0)
        if not other and (attrs or tag not in ("p", "li", "a", "b", "i")):
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            other = (tag in OTHER_TAGS or (tag == "header" and not region)
                     or any(k == "hidden" for k, _ in attrs)
                     or tag not in ("html", "body", *REGION_TAGS) and not OTHER_NAMES.isdisjoint(re.split(r"[^a-z]+", names)))
            if tag in REGION_TAGS and not other and not region:
                self.regions += 1
                region = self.regions
        self.open.append((tag, other, region))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self.tags += 1
        self._close({tag}, REGION_TAGS if tag not in BLOCK_TAGS else ())

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)

    def finish(self) -> list[tuple[str, int, int]]:
        self.close()
        self._end_line()
        return self.lines


def main_text(html: str) -> str:
    """The blocks of the article, joined by line feeds; empty if the page has none."""
    parser = _Lines()
    parser.feed(html)
    lines = parser.finish()
    if not lines:
        return ""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    reach = len(SMOOTHING) // 2
    weight = np.convolve(np.ones(len(ratio)), SMOOTHING)[reach:-reach]
    smooth = np.convolve(ratio, SMOOTHING)[reach:-reach] / weight
    core = np.flatnonzero(smooth >= smooth.mean())
    regions = np.array([region for _, _, region in lines])
    weights = np.bincount(regions[core], [len(lines[i][0]) for i in core], minlength=regions.max() + 1)
    if weights[1:].any():
        chosen = (regions > 0) & (weights[regions] > 0)
    else:  # no element is marked as the article: all from the first cluster to the last
        core = core[ratio[core] >= smooth.mean() / 4]  # without what smoothing alone lifts beside them
        chosen = np.zeros(len(lines), bool)
        chosen[core[0]:core[-1] + 1] = True
    return "\n".join(lines[i][0] for i in np.flatnonzero(chosen))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html), with its code points.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined in page order by a line feed. A null or empty page has an empty text,
    every row gives one row, and further columns are ignored.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
