"""Main text of web pages by comparing each page with its nearest neighbour on the same host.

Pages whose URLs are close share a template. Each page is turned into lines of text, its lines are
aligned with those of the nearest page by their longest common subsequence, and shared lines are
deleted. What is left is then checked against what the page declares: an ``article`` or ``main`` element
with lines of the page's own is content as a whole, even lines that another page repeats, and text outside
such elements isn't. One that the nearest page repeats whole, such as a teaser, goes, unless the page has no
other. Menus, adverts, forms and the like are no content even if unique. Layout names also sit on wrappers around the whole page, so an element that holds an
``article`` or ``main`` is never left out for its name, nor is a form, header or footer that does.

Pages of a host are compared within groups that depend on the pages alone: the result is the same
however Spark deals them out, and the pages of a very large host don't all meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import text_slices, texts

CONTENT_TAGS = {"article", "main"}
# Left out with all they hold, even articles: those are teasers for other pages.
FURNITURE_TAGS = {"aside", "button", "dialog", "head", "iframe", "menu", "nav", "noscript", "object", "script",
                  "select", "style", "svg", "template", "textarea"}
# Parts of a class name that say how a layout is made, not what an element holds: no-sidebar, ad-free.
LAYOUT_PARTS = {"no", "has", "with", "without", "free"}
PAGES_PER_GROUP = 500
COPIES_PER_BATCH = 200
MOST_BROADCAST_HOSTS = 100_000
HEADED_TAGS = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}  # in an article, their ids are link targets
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                   "comments", "cookie", "cookies", "disclaimer", "menu", "nav", "navbar", "navigation",
                   "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social",
                   "sponsored", "subscribe", "widget"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
               "img", "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike",
               "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}


class PageLines(HTMLParser):
    """Text blocks of a page: ``lines`` of (content element, text), in page order, furniture left out.

    Outermost content elements are numbered from 1; text outside them has 0.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str]] = []
        # Tag, opens furniture, opens content, and for possible furniture the number of lines before it.
        self.stack: list[tuple[str, bool, bool, int | None]] = []
        self.furniture = self.content = self.possible = self.elements = 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        while self.stack:
            self._close_element()

    def _end_block(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text = []
        if line:
            self.lines.append((self.elements if self.content else 0, line))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE_TAGS:
            self._end_block()
        if tag in VOID_TAGS:
            return
        content = tag in CONTENT_TAGS
        furniture = tag in FURNITURE_TAGS
        possible = not furniture and not content and (
            tag in ("form", "footer") or tag == "header" and not self.content or self._has_furniture_name(tag, attrs))
        if (furniture or possible) and tag in INLINE_TAGS:
            self._end_block()
        if content and self.possible and not self.furniture:
            self.stack = [(t, f, c, None) for t, f, c, _ in self.stack]
            self.possible = 0
        self.furniture += furniture
        self.elements += content and not self.content
        self.content += content
        self.possible += possible
        self.stack.append((tag, furniture, content, len(self.lines) if possible else None))

    def _has_furniture_name(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body"):
            return False
        keys = ("class", "role") if self.content and tag in HEADED_TAGS else ("class", "id", "role")
        names = {k: v.lower().split() for k, v in attrs if k in keys and v}
        if any(not FURNITURE_NAMES.isdisjoint(found) for found in names.values()):
            return True
        if not self.content or tag in HEADED_TAGS:
            return False
        # Inside an article, names such as ad-slot or comment_list count too.
        parts = [set(name.replace("_", "-").split("-")) for name in names.get("class", [])]
        return any(not FURNITURE_NAMES.isdisjoint(p) and LAYOUT_PARTS.isdisjoint(p) for p in parts)

    def _close_element(self) -> str:
        """Leave the innermost element, without its lines if it turned out to be furniture; its tag."""
        tag, furniture, content, before = self.stack.pop()
        if before is not None:
            self._end_block()
            del self.lines[before:]
            self.possible -= 1
        self.furniture -= furniture
        self.content -= content
        return tag

    def handle_endtag(self, tag: str) -> None:
        if all(t != tag for t, *_ in self.stack):
            return
        if tag not in INLINE_TAGS:
            self._end_block()
        elif not self.furniture and not self.possible:
            # An inline end tag closes nothing but itself.
            if self.stack[-1][0] == tag:
                self.stack.pop()
            return
        while self._close_element() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self.furniture:
            self.text.append(data)


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``.

    Bit-parallel: a row of the alignment table is one integer with a bit per line.
    """
    where: dict[str, int] = {}
    for i, line in enumerate(lines):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(lines)) - 1
    row, rows = full, []
    for line in other:
        hit = row & where.get(line, 0)
        row = (row + hit | row - hit) & full
        rows.append(row)
    found, i, j = set(), len(lines), len(other)
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j - 1] >> i - 1 & 1:
                i -= 1
                found.add(i)
    return found


def main_text(lines: list[tuple[int, str]], neighbour: list[tuple[int, str]]) -> str:
    """The lines that the neighbour doesn't share, put right by the content elements that the page declares."""
    declared = any(element for element, _ in lines)
    shared = shared_lines([t for _, t in lines], [t for element, t in neighbour if declared or not element])
    if not declared:
        return "\n".join(text for i, (_, text) in enumerate(lines) if i not in shared)
    own = {element for i, (element, _) in enumerate(lines) if element and i not in shared}
    return "\n".join(text for element, text in lines if element and (element in own or not own))


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every page; ``text`` is empty where there is none.

    Blocks are joined by a line feed; white space inside a block becomes one space. The neighbour is
    the page before in the order of host and path, or the one after for the first page; copies of the page
    itself are passed over. Hosts of more than ``PAGES_PER_GROUP`` pages are split by path into groups of about
    that size, each with its own neighbours. A null page is empty, null URLs count as one host, repeated
    rows each give a row. Other columns are not carried along.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, waiting, last, before = None, [], None, None

        def result(rows: list[tuple]) -> pa.RecordBatch:
            ids, urls, found = zip(*rows)
            return pa.record_batch([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(found, pa.string()),
                                    pa.array([len(t) for t in found], pa.int64())], ["id", "url", "text", "n_chars"])

        def waited(neighbour: list[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
            """The pages that waited for a neighbour: copies of one page, so they share one text."""
            text = main_text(last, neighbour) if waiting else ""
            for start in range(0, len(waiting), COPIES_PER_BATCH):
                yield result([(*page, text) for page in waiting[start:start + COPIES_PER_BATCH]])
            waiting.clear()

        for batch in text_slices(batches, "html"):
            done = []
            for page_id, url, page_host, html in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "group")),
                                                     texts(batch, "html")):
                lines = PageLines(html).lines
                if page_host != host:
                    yield from waited([])
                    host, last, before = page_host, None, None
                if lines != last:
                    if last is not None:
                        yield from waited(lines)
                    before, last = last, lines
                if before is None:
                    waiting.append((page_id, url))
                else:
                    done.append((page_id, url, main_text(last, before)))
            if done:
                yield result(done)
        yield from waited([])

    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[^:/?#]+:)?//([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)", 1)
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        host.alias("host"), path.alias("path"), F.col(html_column).cast("string").alias("html"))
    large = rows.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / PAGES_PER_GROUP).alias("groups")).filter("groups > 1")
    hosts = large.limit(MOST_BROADCAST_HOSTS + 1).count()
    if hosts:
        rows = rows.join(F.broadcast(large) if hosts <= MOST_BROADCAST_HOSTS else large, "host", "left")
    part = F.pmod(F.xxhash64("path"), F.coalesce("groups", F.lit(1))) if hosts else F.lit(0)
    grouped = rows.withColumn("group", F.concat_ws("|", part, "host"))
    ordered = grouped.repartition("group").sortWithinPartitions("group", "path", "id", F.xxhash64("html")).select(
        "id", "url", "group", "html")
    found = ordered.mapInArrow(run, "id long, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_column, "url": url_column})
