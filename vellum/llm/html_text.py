"""Main text of web pages: parser events, text-to-tag ratios, smoothing and clustering.

The standard library's parser streams a page's events. Each block (heading,
paragraph, list item, cell, text between line breaks) becomes a line with its
text length and its number of tags. The text-to-tag ratios of the lines are
smoothed with a Gaussian and split into two clusters; the high cluster marks
where the content is. The region kept is the smallest element that holds all
those lines (the surrounding ``article`` or ``main`` if there is one), so that an
article's short lines stay with it. Menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles and reader comments are left out. Forms and names
of classes and ids only hint at these: such an element stays if it holds the
page's article or most of its content. The time a page takes grows in step with
its size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
LEFT_OUT = frozenset(
    "script style head title noscript template nav footer aside button select textarea dialog menu iframe object "
    "svg canvas audio video map".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
# Words of class and id names that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead comment comments disqus replies respond cookie cookies consent gdpr "
    "notice notices alert popup modal newsletter subscribe signup share sharing social related recommended widget pagination "
    "pager toolbar skip login".split()
)
READERS = frozenset("comment comments disqus replies respond".split())
# Words that may stand beside them in a name, as in site-footer; others change its meaning, as in social-science.
BESIDE = frozenset(
    "site page main top bottom left right global primary secondary mobile sticky inner outer box block bar wrap wrapper container "
    "list item items area panel group link links button buttons icon icons post posts article articles entry story section form "
    "feed row col slot unit message text thread media to".split()
)
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLINGS = frozenset("p li td th dt dd option".split())  # these end where their next sibling starts
REGIONS = frozenset("article main".split())
CONTAINERS = frozenset("article main section div body td table ul ol dl blockquote center".split())
ONE_CLUSTER = 1.0  # clusters of ratios that lie closer, as natural logarithms, are one
WHITE = re.compile(r"\s+")
NAME_WORD = re.compile(r"[a-z]+")
Line = tuple[str, int, int]  # text, tags since the line before, innermost block


def _furniture_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Words of page furniture in the class names and the id, taken from names that say nothing else."""
    found: set[str] = set()
    for key, value in attrs:
        if value and key in ("class", "id"):
            for name in value.lower().split():
                words = set(NAME_WORD.findall(name))
                if all(w in FURNITURE or w in BESIDE or len(w) < 3 for w in words):
                    found |= words & FURNITURE
    return found


class _Page(HTMLParser):
    """Collects a page's lines and its tree of blocks, numbered as they start; number 0 is the page itself."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents, self.tags_of = [0], [""]
        self.named: dict[int, bool] = {}  # blocks that may be furniture; whether their names speak of reader comments
        self.open: list[tuple[str, int, bool]] = []  # tag, block, left out
        self.opened: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if self.pieces:
            text = WHITE.sub(" ", "".join(self.pieces)).strip()
            if text:
                self.lines.append((text, self.tags, self.open[-1][1] if self.open else 0))
                self.tags = 0
            self.pieces = []

    def close_last(self) -> None:
        self.opened[self.open.pop()[0]] -= 1

    def is_left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT:
            return True
        if tag == "header":  # an article's own header holds its title
            return not any(self.opened[region] for region in REGIONS)
        told = {k: (v or "").lower() for k, v in attrs if k in ("role", "hidden", "aria-hidden")}
        if "hidden" in told or told.get("aria-hidden") == "true" or told.get("role") in ROLES:
            return True
        alone = tag in INLINE and not self.pieces and (not self.open or self.open[-1][0] in CONTAINERS)
        return alone and bool(_furniture_words(attrs))  # inside a sentence, a name takes no words away

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            if self.open and self.open[-1][0] == tag and tag in SIBLINGS:
                self.close_last()
        if self.opened["head"] and (tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD):
            while self.opened["head"]:  # its end tag may be missing
                self.close_last()
        self.tags += 1
        if tag in VOID:
            return
        around, out = self.open[-1][1:] if self.open else (0, False)
        out = out or self.is_left_out(tag, attrs)
        if not out and tag not in INLINE:
            self.parents.append(around)
            self.tags_of.append(tag)
            around = len(self.parents) - 1
            words = set() if tag in HEADINGS or tag in ("body", "html") else _furniture_words(attrs)
            if words or tag == "form":
                self.named[around] = bool(words) and words <= READERS
        self.open.append((tag, around, out))
        self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if not self.opened[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self.close_last()
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break  # a stray inline end tag closes no block

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.close_last()  # text starts the body
        if not (self.open and self.open[-1][2]):
            self.pieces.append(data)

    def summed(self, values: Iterable[tuple[int, int]]) -> list[int]:
        """For every block, the sum of the (block, number) pairs that lie in it."""
        total = [0] * len(self.parents)
        for block, value in values:
            total[block] += value
        for block in range(len(total) - 1, 0, -1):
            total[self.parents[block]] += total[block]
        return total

    def inside(self, blocks: Container[int]) -> list[bool]:
        """For every block, whether it is one of ``blocks`` or lies in one."""
        found = [0 in blocks]
        for block in range(1, len(self.parents)):
            found.append(found[self.parents[block]] or block in blocks)
        return found


def _content_lines(lines: list[Line], sigma: float) -> np.ndarray:
    """Which lines lie in the high cluster of the smoothed text-to-tag ratios, taken as logarithms."""
    ratios = np.log([len(text) / max(tags, 1) for text, tags, _ in lines])  # else one long line outweighs its neighbours
    reach = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(ratios, kernel)[reach : reach + len(ratios)] / np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]
    low, high = smooth.min(), smooth.max()
    while True:  # two means on one axis; the limit between them only moves while a line changes sides
        limit = (low + high) / 2
        upper = smooth >= limit
        if upper.all():
            return upper
        new = smooth[~upper].mean(), smooth[upper].mean()
        if np.allclose(new, (low, high)):
            return upper if high - low > ONE_CLUSTER else np.ones_like(upper)
        low, high = new


def _without_furniture(page: _Page, regions: set[int], sigma: float) -> list[Line]:
    """The lines outside blocks that may be furniture, unless such a block holds the page's article or most content."""
    furniture = set(page.named) - regions
    within = page.inside(furniture)
    if not any(within[block] for _, _, block in page.lines):
        return page.lines
    content = [(block, len(text)) for (text, _, block), kept in zip(page.lines, _content_lines(page.lines, sigma)) if kept]
    by_readers = page.inside({block for block, readers in page.named.items() if readers})
    total = sum(n for block, n in content if not by_readers[block])
    weight, blocks = page.summed(content), page.summed((block, 1) for block, _ in content)
    filled = page.summed((block, 1) for _, _, block in page.lines)
    articles = [e for e in regions if filled[e] and e not in page.named]
    all_within = all(within[e] for e in articles)
    holds = page.summed((e, 1) for e in articles if all_within or page.tags_of[e] == "main")
    least = 1 if all_within else 3  # beside a short article, one long notice is no content
    most = lambda e: 2 * weight[e] > total and blocks[e] >= least and (not page.named[e] or not total)
    dropped = page.inside({e for e in furniture if not holds[e] and not most(e)})
    return [line for line in page.lines if not dropped[line[2]]]


def main_text(html: str, sigma: float = 1.0) -> str:
    """Text of the page's main region, blocks joined by one space; empty when there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    regions = {e for e, tag in enumerate(page.tags_of) if tag in REGIONS}
    lines = _without_furniture(page, regions, sigma) if page.lines else []
    if not lines:
        return ""
    content = [(block, len(text)) for (text, _, block), kept in zip(lines, _content_lines(lines, sigma)) if kept]
    in_region = page.inside(regions)
    marked = [(block, n) for block, n in content if in_region[block]]
    if 2 * sum(n for _, n in marked) > sum(n for _, n in content):
        content = marked
    held = page.summed((block, 1) for block, _ in content)
    shared = [e for e in range(1, len(held)) if held[e] == len(content)]  # outermost first
    holders = [e for e in shared if e in regions] or [e for e in shared if page.tags_of[e] in CONTAINERS]
    if content is marked and regions.isdisjoint(shared):  # several articles side by side
        chosen = {e for e in regions if held[e]}
    else:
        chosen = set(holders[-1:]) or {0}
    kept = page.inside(chosen)
    return " ".join(text for text, _, block in lines if kept[block])


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``; text is empty where html is null or has no content."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, sigma) if html else "" for html in batch.column(2).to_pylist()]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        scan, "page_id long, url string, text string, n_chars long"
    )
