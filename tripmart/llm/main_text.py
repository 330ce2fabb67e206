"""Main text of web pages: nearest-URL page differencing.

Pages of one site share what is not their article. Every page is read as lines
of text, paired with the page of the same host whose URL is nearest and whose
lines differ (one page often stands under several URLs), and the two are
aligned by a longest common subsequence; shared lines go. Markup says more
where it can: lines in menus, forms, adverts and the like are no text of the
page, and lines within an article element belong to it even if another page
quotes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.exchange import bucket_count

NO_TEXT = frozenset("head title nav header footer aside form script style noscript template iframe object svg select button dialog menu".split())
NO_TEXT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header"
    " menu nav navbar navigation newsletter notice notices popup promo related share sidebar social sponsored subscribe".split()
)
"""Words of class, id or role that mark parts which are not the article."""

ABOUT_OTHERS = frozenset("has with no without is not show hide fixed sticky".split())
"""Words that make a class speak of another part, as in ``has-sidebar`` or ``header-fixed``."""

MAIN = frozenset(("article", "main"))
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Elements whose end tag may be left out: what ends them, and within what that holds.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS_ITEM = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"tbody", "tr", "td", "th"}, {"table"}),
}


def _names_no_text(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether class, id or role say that an element is not part of the article."""
    if tag in MAIN or tag in ("html", "body"):
        return False
    names = (re.split("[_-]+", name) for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split())
    return any(not NO_TEXT_NAMES.isdisjoint(words) and ABOUT_OTHERS.isdisjoint(words) for words in names)


class _Lines(HTMLParser):
    """The text blocks of a page, each with whether it lies in the article element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, text counts, within the article
        self.block: list[str] = []
        self.lines: list[tuple[str, bool]] = []

    def _state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (True, False)

    def _end_block(self) -> None:
        text = " ".join("".join(self.block).split())
        if text:
            self.lines.append((text, self._state()[1]))
        self.block.clear()

    def _close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """End the outermost open element of ``tags`` that no element of ``within`` holds."""
        found = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in within:
                break
            if self.open[i][0] in tags:
                found = i
        if found is not None:
            del self.open[found:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_block()
        if tag not in IN_HEAD and tag != "head":
            self._close({"head"}, set())
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, {"td", "th", "li", "article", "div", "section", "blockquote", "button"})
        if tag in ENDS_ITEM:
            self._close(*ENDS_ITEM[tag])
        if tag in VOID:
            return
        counts, main = self._state()
        self.open.append((tag, counts and tag not in NO_TEXT and not _names_no_text(tag, attrs), main or tag in MAIN))

    def handle_startendtag(self, tag, attrs):
        if tag not in VOID:
            self.handle_starttag(tag, attrs)  # HTML ignores the slash
        elif tag not in INLINE:
            self._end_block()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break  # a stray end tag ends no block

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.open.pop()  # text begins the body
        if self._state()[0]:
            self.block.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.lines


ROWS_KEPT = 256


def common_lines(ours: list[str], theirs: list[str]) -> set[int]:
    """Places in ``ours`` of a longest common subsequence of both.

    A row of the usual table is one number: bit j is 0 where the subsequence
    grows with line j of ``theirs``. Only some rows are kept; those between
    them are worked out again on the way back.
    """
    places = dict.fromkeys(set(ours).intersection(theirs), 0)
    for j, line in enumerate(theirs):
        if line in places:
            places[line] |= 1 << j
    every = (1 << len(theirs)) - 1

    def rows(row: int, lines: list[str]) -> Iterator[int]:
        for line in lines:
            grows = row & places.get(line, 0)
            row = ((row + grows) | (row - grows)) & every
            yield row

    kept, last = [every], every
    for i in range(0, len(ours), ROWS_KEPT):
        for last in rows(last, ours[i : i + ROWS_KEPT]):
            pass
        kept.append(last)
    found, j = set(), len(theirs) - 1
    for block in range(len(kept) - 2, -1, -1):
        first = block * ROWS_KEPT
        table = [kept[block], *rows(kept[block], ours[first : first + ROWS_KEPT])]
        i = len(table) - 1
        while i and j >= 0:
            if table[i] >> j & 1:
                j -= 1
            elif table[i - 1] >> j & 1:
                i, j = i - 1, j - 1
                found.add(first + i)
            else:
                i -= 1
    return found


class Copies(NamedTuple):
    """Neighbours by URL with the same lines: their host, first and last path, and lines."""

    host: str
    first: str
    last: str
    lines: list[str]
    main: list[bool]

    def same(self, other: Copies | None) -> bool:
        return other is not None and (self.host, self.lines, self.main) == (other.host, other.lines, other.main)

    def key(self) -> bytes:
        return sha256(repr((self.host, self.lines, self.main)).encode(errors="surrogatepass")).digest()


def _text(page: Copies, before: Copies | None, after: Copies | None) -> tuple[int, str]:
    """The page's text, compared with that neighbour of the same host whose path has most in common.

    Also how long that common part is, -1 if there is no such neighbour.
    """
    near = [(len(commonprefix(paths)), o) for o, paths in ((before, before and [before.last, page.first]), (after, after and [page.last, after.first])) if o and o.host == page.host != ""]
    closeness, other = max(near, key=lambda n: n[0], default=(-1, None))
    whole = any(page.main)  # with an article element, other lines are not the article
    loose = [i for i, main in enumerate(page.main) if not main]
    shared: set[int] = set()
    if other is not None and loose and not whole:
        theirs = [t for t, main in zip(other.lines, other.main) if not main]
        shared = {loose[i] for i in common_lines([page.lines[i] for i in loose], theirs)}
    return closeness, " ".join(t for i, (t, main) in enumerate(zip(page.lines, page.main)) if main or not (whole or i in shared))


_LINES = "host: string, first: string, last: string, lines: array<string>, main: array<boolean>"
_PAGE = pa.struct([("host", pa.string()), ("first", pa.string()), ("last", pa.string()), ("lines", pa.list_(pa.string())), ("main", pa.list_(pa.bool_()))])
_COMPARED = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("key", pa.binary()), ("border", pa.int32()), ("place", pa.int32()), ("page", _PAGE)]
)
_FOUND = pa.schema([("key", pa.binary()), ("closeness", pa.int32()), ("found", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages of one partition, in order of URL.

    Pages at either end wait for what lies beyond the border, under the key
    of their lines. The two outermost of each end are sent to their border.
    """
    part = TaskContext.get().partitionId()
    before = page = None
    number, rows, out = 0, [], []

    def finish(after: Copies | None) -> None:
        waits = number == 0 or after is None
        text, key = (None, page.key()) if waits else (_text(page, before, after)[1], None)
        out.extend((doc, url, text, key, None, None, None) for doc, url in rows)
        if number < 2:
            out.append((None, None, None, None, part, 2 + number, page._asdict()))
        if after is None:
            ends = [page] if before is None else [before, page]
            out.extend((None, None, None, None, part + 1, 2 - len(ends) + i, p._asdict()) for i, p in enumerate(ends))

    for batch in batches:
        for i in range(0, batch.num_rows, 50):
            for r in batch.slice(i, 50).to_pylist():
                lines = page_lines(r["html"] or "")
                new = Copies(r["host"], r["path"], r["path"], [t for t, _ in lines], [m for _, m in lines])
                if new.same(page):
                    page = page._replace(last=new.last)
                else:
                    if page is not None:
                        finish(new)
                        before, number = page, number + 1
                    page, rows = new, []
                rows.append((r["page_id"], r["url"]))
            if out:
                yield _batch(out, _COMPARED)
                out.clear()
    if page is not None:
        finish(None)
        yield _batch(out, _COMPARED)


def _join_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages next to each border: two pages from either side, in order."""
    border, pages = None, []

    def finish() -> Iterator[pa.RecordBatch]:
        groups: list[Copies] = []
        inner = set()
        for place, page in pages:
            if groups and page.same(groups[-1]):
                groups[-1] = groups[-1]._replace(last=page.last)
            else:
                groups.append(page)
            if place in (1, 2):
                inner.add(len(groups) - 1)
        around = [None, *groups, None]
        yield _batch([(groups[i].key(), *_text(groups[i], around[i], around[i + 2])) for i in sorted(inner)], _FOUND)

    for batch in batches:
        for r in batch.to_pylist():
            if r["border"] != border and pages:
                yield from finish()
                pages = []
            border = r["border"]
            pages.append((r["place"], Copies(**r["page"])))
    if pages:
        yield from finish()


BROADCAST_PARTITIONS = 2000
"""With more partitions, the texts found at their borders are joined by shuffling instead."""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: (page_id, url, text).

    White space within a block becomes one space, blocks are joined by one
    space in page order. A page without text, or null, gives an empty text. A
    page alone on its host has nothing to be compared with and keeps its
    lines, as does one without URL. Copies of a page are not compared with each
    other. Columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    address = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^#]*)"
    near = (
        pages.select(
            F.col("page_id").cast("long").alias("page_id"), "url", "html",
            *(F.coalesce(F.regexp_extract("url", address, i), F.lit("")).alias(name) for i, name in ((1, "host"), (2, "path"))),
        )
        .withColumn("host", F.lower("host"))
        .repartitionByRange(bucket_count(pages.sparkSession), "host", "path", "page_id")
        .sortWithinPartitions("host", "path", "page_id")
    )
    compared = near.mapInArrow(
        _compare, f"page_id long, url string, text string, key binary, border int, place int, page struct<{_LINES}>"
    )
    # Each border has four pages at most, so any number of borders is joined side by side.
    borders = compared.where("border is not null").select("border", "place", "page").repartition("border").sortWithinPartitions("border", "place")
    found = borders.mapInArrow(_join_borders, "key binary, closeness int, found string").groupBy("key").agg(F.max(F.struct("closeness", "found")).alias("best"))
    found = found.select("key", "best.found")
    waiting = compared.where("border is null").select("page_id", "url", "text", "key")
    if bucket_count(pages.sparkSession) <= BROADCAST_PARTITIONS:
        found = F.broadcast(found)  # two pages for each partition at most
    else:  # pages that do not wait are spread evenly
        waiting = waiting.withColumn("key", F.coalesce("key", F.xxhash64("page_id").cast("binary")))
    return waiting.join(found, "key", "left").select("page_id", "url", F.coalesce("text", "found").alias("text"))


def main_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every page and its length."""
    found = extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
