"""The main text of web pages, by boosted trees over the nodes of a page's tree.

Each block of a page (a section, list, paragraph ..) is described by its tag, the
words of its class, id and role, its depth, how dense its text and links are, and
its place and share among its siblings. Trees give the log odds that it holds
article text. The choices are then made together, from the leaves up: a dropped
block takes all blocks in it along, so no choice contradicts another.

The trees are trained on pages with known answers that ``page_layouts`` makes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import text_slices
from logmetrics.llm.page_layouts import TRUTH, labelled_pages
from logmetrics.llm.trees import Tree, fit_trees
from logmetrics.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never read.
SILENT = frozenset("script style noscript template head title svg iframe object select textarea "
                   "button canvas audio video".split())
# Elements that can stand in a head; any other start tag, or text, ends it.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template "
                       "title html head".split())
# Blocks that are judged; the others go with the block they are in.
JUDGED = ("p", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form",
          "ul", "ol", "dl", "table", "figure", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5",
          "h6", "address", "details", "fieldset", "body")
BREAKS = frozenset([*JUDGED, *"li tr td th dt dd thead tbody caption figcaption summary html hr "
                              "legend".split()])
# Starting one of these ends an open element of the same row.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table body div section article".split())
TAG_GROUPS = ({"p", "blockquote", "pre"}, {"div", "section"}, {"article", "main"}, {"nav"},
              {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"}, {"ul", "ol", "dl"},
              {"table"}, {"h1", "h2", "h3", "h4", "h5", "h6"})
# Words in class, id and role that tell a block's purpose.
NAME_GROUPS = (
    {"nav", "menu", "navigation", "breadcrumb", "breadcrumbs", "navbar", "toc", "pager", "pagination"},
    {"header", "masthead", "top", "topbar", "logo", "banner", "branding"},
    {"footer", "bottom", "copyright", "colophon", "contentinfo", "legal"},
    {"sidebar", "side", "aside", "rail", "widget", "widgets", "complementary"},
    {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "adsense"},
    {"cookie", "cookies", "notice", "consent", "alert", "popup", "modal", "overlay", "gdpr", "warning"},
    {"comment", "comments", "reply", "replies", "discussion", "disqus", "respond", "reviews"},
    {"share", "social", "related", "recommended", "recommendations", "tags", "newsletter", "subscribe",
     "signup", "login", "search", "popular", "trending"},
    {"article", "content", "post", "entry", "story", "main", "body", "text", "page", "prose"},
)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Block:
    """A judged element; ``chars`` and the like are those of everything in it."""

    tag: str
    names: set[str]
    parent: int
    depth: int
    place: int = 0
    children: int = 0
    chars: int = 0
    linked: int = 0
    words: int = 0
    stops: int = 0
    elements: int = 0
    paragraphs: int = 0
    own: int = 0
    truth: int = 0


@dataclass
class Page(HTMLParser):
    """Blocks of a page, and its text in order as (block, is new line, text)."""

    blocks: list[Block] = field(default_factory=lambda: [Block("body", set(), -1, 0)])
    pieces: list[tuple[int, bool, str]] = field(default_factory=list)
    open: list[tuple[str, int]] = field(default_factory=lambda: [("", 0)])
    silent: int = 0
    links: int = 0
    broken: bool = True

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def end_head(self) -> None:
        """End a head that was left open, as its end tag may be left out."""
        while self.open[-1][0] == "head":
            self.end({"head"})

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self.end_head()
        if tag == "br":
            self.pieces.append((self.open[-1][1], False, " "))
        if tag in BREAKS:
            self.broken = True
            if "body" == tag or "html" == tag:
                return
            if tag in JUDGED:
                self.end({"p"}, SCOPES)
            elif tag in ENDED_BY:
                self.end(ENDED_BY[tag], SCOPES - ENDED_BY[tag])
        block = self.open[-1][1]
        self.blocks[block].elements += 1
        if tag in VOID:
            return
        if tag in JUDGED:
            above = self.blocks[block]
            known = dict(attrs)
            named = " ".join(known.get(k) or "" for k in ("class", "id", "role"))
            self.blocks.append(Block(tag, {w.lower() for w in WORD.findall(named)}, block,
                                     above.depth + 1, above.children, truth=int(TRUTH in known)))
            above.children += 1
            block = len(self.blocks) - 1
        self.open.append((tag, block))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def end(self, tags: set[str], stop: frozenset[str] | set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` and all in it, if none of ``stop`` is between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                for tag, _ in self.open[i:]:
                    self.silent -= tag in SILENT
                    self.links -= tag == "a"
                del self.open[i:]
                return
            if self.open[i][0] in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        self.broken |= tag in BREAKS
        self.end({tag})

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if self.silent:
            return
        words = data.split()
        if not words:
            if data:
                self.pieces.append((self.open[-1][1], False, " "))
            return
        at = self.open[-1][1]
        self.pieces.append((at, self.broken, data))
        self.broken = False
        block, size = self.blocks[at], sum(map(len, words))
        block.chars += size
        block.own += size
        block.words += len(words)
        block.stops += data.count(".") + data.count(",")
        block.linked += size if self.links else 0

    def features(self) -> np.ndarray:
        """A row for each block; also adds up what lies in each."""
        for block in reversed(self.blocks):
            block.paragraphs += block.tag == "p"
            if block.parent >= 0:
                above = self.blocks[block.parent]
                for name in ("chars", "linked", "words", "stops", "elements", "paragraphs"):
                    setattr(above, name, getattr(above, name) + getattr(block, name))
                above.truth |= block.truth
        whole = max(1, self.blocks[0].chars)
        rows = []
        for b in self.blocks:
            above = self.blocks[max(b.parent, 0)]
            chars = max(1, b.chars)
            rows.append([
                *(b.tag in g for g in TAG_GROUPS), *(bool(b.names & g) for g in NAME_GROUPS),
                *(above.tag in g for g in TAG_GROUPS[2:8]), *(bool(above.names & g) for g in NAME_GROUPS),
                b.depth, b.place, above.children, b.place / max(1, above.children),
                np.log1p(b.chars), b.chars / whole, b.chars / max(1, above.chars), b.linked / chars,
                b.words / (b.elements + 1), b.stops / max(1, b.words), chars / max(1, b.words),
                b.paragraphs, b.own / chars])
        return np.array(rows, float)

    def text(self, odds: np.ndarray) -> str:
        """The text of the blocks that are best kept, given each block's log odds."""
        keep, drop = odds.copy(), -odds
        for i in range(len(odds) - 1, 0, -1):
            above = self.blocks[i].parent
            keep[above] += max(keep[i], drop[i])
            drop[above] += drop[i]
        kept = np.ones(len(odds), bool)
        for i in range(1, len(odds)):
            kept[i] = kept[self.blocks[i].parent] and keep[i] > drop[i]
        lines: list[list[str]] = [[]]
        new = False
        for block, starts, data in self.pieces:
            new |= starts
            if kept[block]:
                if new:
                    lines.append([])
                    new = False
                lines[-1].append(data)
        return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))


def read_page(html: str) -> Page:
    page = Page()
    page.feed(html)
    page.close()
    return page


def fit_page_model() -> tuple[float, list[Tree]]:
    """Trees for the log odds that a block holds article text."""
    x, y = [], []
    for html in labelled_pages():
        page = read_page(html)
        x.append(page.features())
        y += [b.truth for b in page.blocks]
    return fit_trees(np.concatenate(x), np.array(y, float), depth=4)


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each page in ``pages``.

    Blocks are lines, white space in them is one space. A page without article
    text, or with null or empty html, has an empty text. Every row keeps its
    row; columns other than page_id, url and html are ignored.
    """
    base, trees = fit_page_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", 2 << 20):
            read = [read_page(html) for html in batch.column("html").to_pylist()]
            rows = [page.features() for page in read]
            x = np.concatenate(rows)
            odds = np.split(base + sum((tree.scores(x) for tree in trees), np.zeros(len(x))),
                            np.cumsum([len(r) for r in rows])[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"),
                 pa.array([page.text(o) for page, o in zip(read, odds)], pa.string())],
                ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
