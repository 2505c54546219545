"""The main text of web pages, found by composite text density.

Every element gets a density: its characters for each tag, lowered where the text
or the tags are links. The element whose children have the highest sum of
densities holds the article. The lowest density on its path up to the body is the
threshold for what stands beside that path and belongs to the text, too.

Menus, side bars, adverts and the like are left out before that. Names and forms are
weak signs of them, as a wrapper of the whole page may be a form or have the class
"has-sidebar". So they don't count where an element holds the article or most text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.shared import text_batches

# Comments, declarations, raw elements with their text, and tags. What isn't closed runs
# to the end of the page, and no part is tried twice, so the time follows the length.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+(?:\Z|>.*?(?:</\1\s*+>|\Z))"
    r"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold an article's text, and words in class, id or role that hint at it.
ASIDE = set("head nav footer aside menu button select dialog".split())
NAMES = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navbar navigation sidebar breadcrumb breadcrumbs "
    "footer comment comments disqus cookie cookies consent notice newsletter subscribe popup modal share social related "
    "contentinfo complementary search pagination".split()
)
COMMENTS = {"comment", "comments", "disqus"}
# The share of a page's text, links left out, above which names and forms don't count. The
# higher one is for comments and beside an article, where long threads and notices occur.
MOST, NEARLY_ALL = 0.5, 0.9
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# What a start tag ends if it is still open.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Page:
    """The elements of a page in order, with what stands in each, and its text by element."""

    def __init__(self, html: str):
        self.tags, self.parent, self.last = ["body"], [-1], [0]
        self.chars, self.link_chars, self.inner, self.links = [0], [0], [0], [0]
        self.aside, self.hinted, self.thread = [False], [False], [False]
        self.texts: list[tuple[int, str | None]] = []  # None ends a block
        self.open, self.count = [0], Counter()
        at = 0
        for found in MARKUP.finditer(html):
            self._text(html[at : found.start()])
            at = found.end()
            if found[3]:
                (self._end if found[2] else self._start)(found[3].lower(), found[4])
        self._text(html[at:])
        while len(self.open) > 1:
            self._close()
        self.last[0] = len(self.tags) - 1
        self._set_aside()
        for node in range(len(self.tags) - 1, 0, -1):
            if not self.aside[node]:
                up = self.parent[node]
                self.chars[up] += self.chars[node]
                self.link_chars[up] += self.link_chars[node]
                self.inner[up] += self.inner[node] + 1
                self.links[up] += self.links[node] + (self.tags[node] == "a")

    def _set_aside(self) -> None:
        """Mark what doesn't belong to the article, with all that stands in it."""
        plain = [0 if aside else chars - linked for aside, chars, linked in zip(self.aside, self.chars, self.link_chars)]
        articles = [int(name in ("article", "main") and not hinted) for name, hinted in zip(self.tags, self.hinted)]
        for node in range(len(self.tags) - 1, 0, -1):
            if not self.aside[node]:
                plain[self.parent[node]] += plain[node]
                articles[self.parent[node]] += articles[node]
        for node in range(1, len(self.tags)):
            if self.hinted[node] and self.tags[node] not in ("article", "main") and not articles[node]:
                least = NEARLY_ALL if self.thread[node] or articles[0] else MOST
                self.aside[node] = self.aside[node] or plain[node] <= least * plain[0]
            self.aside[node] = self.aside[node] or self.aside[self.parent[node]]

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text)
            size, node = len("".join(text.split())), self.open[-1]
            self.chars[node] += size
            self.link_chars[node] += size if self.count["a"] else 0
            self.texts.append((node, text))

    def _close(self) -> None:
        node = self.open.pop()
        self.last[node] = len(self.tags) - 1
        self.count[self.tags[node]] -= 1
        if self.tags[node] in BLOCKS:
            self.texts.append((node, None))

    def _close_to(self, names: set[str]) -> None:
        """Close the innermost open element of ``names``, and all within it."""
        while len(self.open) > 1:
            name = self.tags[self.open[-1]]
            self._close()
            if name in names:
                break

    def _start(self, name: str, rest: str) -> None:
        if name in ("html", "body"):
            return
        if name in VOID:
            self.texts.append((self.open[-1], None if name in BLOCKS else " "))
            return
        if name in BLOCKS and self.count["p"]:
            self._close_to({"p"})
        inside = self.tags[self.open[-1]]
        if inside in ENDED.get(name, ()):
            self._close()
        node, up = len(self.tags), self.open[-1]
        words = {w for m in LABELS.finditer(rest) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())} if rest else set()
        page_header = name == "header" and not (self.count["article"] or self.count["main"])
        self.tags.append(name)
        self.parent.append(up)
        self.last.append(node)
        for column in (self.chars, self.link_chars, self.inner, self.links):
            column.append(0)
        self.aside.append(self.aside[up] or name in ASIDE or page_header)
        self.hinted.append(name == "form" or not NAMES.isdisjoint(words))
        self.thread.append(not COMMENTS.isdisjoint(words))
        self.open.append(node)
        self.count[name] += 1
        if name in BLOCKS:
            self.texts.append((node, None))

    def _end(self, name: str, rest: str) -> None:
        if self.count[name] > 0:
            self._close_to({name})

    def densities(self) -> list[float]:
        """Characters for each tag, with less weight the more of them are links."""
        all_chars = max(self.chars[0], 1)
        share = self.link_chars[0] / all_chars
        out = []
        for chars, linked, tags, links in zip(self.chars, self.link_chars, self.inner, self.links):
            if not chars:
                out.append(0.0)
                continue
            tags = max(tags, 1)
            base = math.log(chars / max(chars - linked, 1) * linked + share * chars + math.e)
            ratio = chars / max(linked, 1) * tags / max(links, 1)
            out.append(chars / tags * max(math.log(max(ratio, 1.0)) / max(math.log(base + 1), 0.1), 0.0))
        return out


def main_text(html: str) -> str:
    """The text of the article in ``html``: its blocks in order, joined by empty lines.

    Menus, headers, footers, side bars, notices, adverts, forms and comments are left
    out. White space within a block becomes one space. Without text it is empty.
    """
    page = _Page(html)
    density = page.densities()
    sums = [0.0] * len(density)
    for node in range(1, len(density)):
        if not page.aside[node]:
            sums[page.parent[node]] += density[node]
    best = max(range(len(sums)), key=lambda node: (sums[node], density[node], -node))
    path, node = {best}, best
    while page.parent[node] >= 0:
        node = page.parent[node]
        path.add(node)
    threshold = min(density[node] for node in path)
    taken = [False] * len(density)
    for node, up in enumerate(page.parent):
        if page.aside[node]:
            continue
        beside = up in path and up != best and node not in path and density[node] >= threshold > 0
        taken[node] = node == best or beside or (up >= 0 and taken[up])
    blocks, block = [], []
    for node, text in [*page.texts, (0, None)]:
        if text is None:
            if words := " ".join("".join(block).split()):
                blocks.append(words)
            block = []
        elif taken[node]:
            block.append(text)
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """``own``, a struct of the ``keep`` columns, and the main ``text`` of each row's page.

    Null html and pages without text give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 0):
            texts = [main_text(html or "") for html in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(texts, pa.string())], names=["own", "text"])

    rows = pages.select(F.col(f"`{html_col}`").alias("html"), F.struct(*(F.col(f"`{name}`") for name in keep)).alias("own"))
    return rows.mapInArrow(run, f"own {rows.schema['own'].dataType.simpleString()}, text string")
