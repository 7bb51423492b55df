"""Per-page HTML reading used by the page-ingestion jobs.

Spark has no HTML parser, so each stored page is read once inside an Arrow
UDF: plain markup by one regular expression, and from the first odd place on
by the standard library's ``html.parser``, which takes several times as long.
The helper only pulls out the few raw pieces the jobs need; every later
rule (header renames, forward fill, date parsing, filters) runs as Spark
expressions.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Python workers need not have this package installed: the page reader is
# shipped with each task by value instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Class attribute of the list that holds release links on a listing page.
DEFAULT_LIST_CLASS = "wd_layout-simple wd_item_list"

# Phrase in a page's visible text that marks a scheduled index review.
REVIEW_PHRASE = "quarterly rebalance"

# Pages whose parts are held as Python objects at once.
SLICE_PAGES = 128

PAGE_PARTS = T.StructType(
    [
        T.StructField("has_table", T.BooleanType()),
        T.StructField("table_rows", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("date_text", T.StringType()),
        T.StructField("is_review", T.BooleanType()),
        T.StructField("has_list", T.BooleanType()),
        T.StructField("links", T.ArrayType(T.StringType())),
    ]
)

# Pieces of the pattern below: white space in a tag, and quoted attributes.
_SPACE = r"[ \t\r\n\f]"
_ATTRIBUTES = rf'(?:{_SPACE}+[a-z][-a-z0-9:_]*="[^"<>&]*")*+'
_ATTRIBUTE = re.compile(r'([a-z][-a-z0-9:_]*)="([^"]*)"')

# Markup that can be read in one way only.  Elements whose content is not
# markup are taken whole.
_PLAIN = re.compile(
    r"(?P<text>[^<]++)"
    r"|</(?P<end>[a-z][a-z0-9]*+)>"
    r"|<(?!(?:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)\b)"
    rf"(?P<start>[a-z][a-z0-9]*+)(?P<attributes>{_ATTRIBUTES}){_SPACE}*(?P<empty>/?)>"
    r"|<title>(?P<title>[^<]*+)</title>"
    rf"|<(?P<hidden>script|style){_ATTRIBUTES}{_SPACE}*>(?:[^<]++|<(?!!--|/))*+</(?P=hidden)>"
    r"|(?P<comment><!--(?!-?>)(?:[^-]++|-(?!-))*+-->)"
    r"|<!(?i:doctype)[ a-zA-Z]*+>"
)


class _PageReader(HTMLParser):
    """Collects the first table's td rows, the first xn-chron span, the
    visible text and the links of the first matching ``ul``."""

    def __init__(self, list_class: str):
        super().__init__(convert_charrefs=True)
        self.list_class = list_class
        self.text_parts: list[str] = []
        # the text node being read; the parser may hand it over in chunks
        self.node: list[str] = []
        self.hidden = False
        # first table
        self.table_depth = 0
        self.table_done = False
        self.has_table = False
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        # rows and cells that hold the table being read
        self.outer: list[tuple[list[str] | None, list[str] | None]] = []
        # first span.xn-chron
        self.span_depth = 0
        self.span_done = False
        self.span_text: list[str] | None = None
        # first ul of the list class
        self.ul_depth = 0
        self.list_done = False
        self.has_list = False
        self.links: list[str] = []

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        self.row = None

    def handle_starttag(self, tag, attrs):
        self._close_node()
        if tag in ("script", "style"):
            self.hidden = True
        elif tag == "table":
            if not self.table_done:
                if self.table_depth:
                    self.outer.append((self.row, self.cell))
                    self.row = self.cell = None
                self.table_depth += 1
                self.has_table = True
        elif tag == "tr" and self.table_depth:
            self._close_row()
            self.row = []
            self.rows.append(self.row)
        elif tag == "td" and self.table_depth and self.row is not None:
            self._close_cell()
            self.cell = []
        elif tag == "span":
            if self.span_text is not None:
                self.span_depth += 1
            elif not self.span_done:
                classes = (dict(attrs).get("class") or "").split()
                if "xn-chron" in classes:
                    self.span_text = []
                    self.span_depth = 1
        elif tag == "ul":
            if self.ul_depth:
                self.ul_depth += 1
            elif not self.list_done and dict(attrs).get("class") == self.list_class:
                self.ul_depth = 1
                self.has_list = True
        elif tag == "a" and self.ul_depth:
            href = dict(attrs).get("href")
            if href is not None:
                self.links.append(href)

    def handle_endtag(self, tag):
        self._close_node()
        if tag in ("script", "style"):
            self.hidden = False
        elif tag == "table" and self.table_depth:
            self._close_row()
            self.table_depth -= 1
            if self.table_depth:
                self.row, self.cell = self.outer.pop()
            else:
                self.table_done = True
        elif tag == "tr" and self.table_depth:
            self._close_row()
        elif tag == "td" and self.table_depth:
            self._close_cell()
        elif tag == "span" and self.span_text is not None:
            self.span_depth -= 1
            if not self.span_depth:
                self.span_done = True
        elif tag == "ul" and self.ul_depth:
            self.ul_depth -= 1
            if not self.ul_depth:
                self.list_done = True

    def handle_comment(self, data):
        self._close_node()

    def read_plain(self, html: str) -> int:
        """Read plain markup from the start on; return where it ends."""
        at = 0
        while found := _PLAIN.match(html, at):
            kind, at = found.lastgroup, found.end()
            if kind == "text":
                self.handle_data(unescape(found[0]))
            elif kind == "end":
                self.handle_endtag(found["end"])
            elif kind == "empty":
                self.handle_starttag(found["start"], _ATTRIBUTE.findall(found["attributes"]))
                if found["empty"]:
                    self.handle_endtag(found["start"])
            elif kind == "title":
                self.handle_starttag("title", [])
                self.handle_data(unescape(found["title"]))
                self.handle_endtag("title")
            elif kind:
                # A comment or a hidden element only ends the text before it.
                self._close_node()
        return at

    def handle_data(self, data):
        if not self.hidden:
            self.node.append(data)

    def _close_node(self):
        """Pass one whole text node on."""
        if not self.node:
            return
        data, self.node = "".join(self.node), []
        self.text_parts.append(data)
        piece = data.strip()
        for _, cell in (*self.outer, (self.row, self.cell)):
            if piece and cell is not None:
                cell.append(piece)
        if self.span_text is not None and not self.span_done:
            self.span_text.append(data)


def read_page(html: str | None, list_class: str = DEFAULT_LIST_CLASS) -> dict:
    """Raw parts of one page as a plain dict (see ``PAGE_PARTS``)."""
    reader = _PageReader(list_class)
    if html:
        plain = reader.read_plain(html)
        if plain < len(html):
            reader.feed(html[plain:])
            reader.close()
    reader._close_node()
    # Tables left open end with the page, the innermost first.
    reader._close_row()
    while reader.outer:
        reader.row, reader.cell = reader.outer.pop()
        reader._close_row()
    text = "".join(reader.text_parts).lower()
    span = reader.span_text
    return {
        "has_table": reader.has_table,
        "table_rows": reader.rows if reader.has_table else None,
        "date_text": "".join(span).strip() if span is not None else None,
        "is_review": REVIEW_PHRASE in text,
        "has_list": reader.has_list,
        "links": reader.links if reader.has_list else None,
    }


def read_pages(pages: pa.Array, list_class: str = DEFAULT_LIST_CLASS) -> pa.Array:
    """``PAGE_PARTS`` of each page.  Few pages at a time are held as Python
    objects, however many there are."""
    parts_type = to_arrow_type(PAGE_PARTS)
    read = [
        pa.array([read_page(h.as_py(), list_class) for h in pages[i : i + SLICE_PAGES]], parts_type)
        for i in range(0, len(pages), SLICE_PAGES)
    ]
    return pa.concat_arrays(read) if read else pa.array([], parts_type)


def page_parts(html: Column, list_class: str = DEFAULT_LIST_CLASS) -> Column:
    """Column of ``PAGE_PARTS`` structs read from an html column."""

    @F.arrow_udf(PAGE_PARTS)
    def _parts(pages: pa.Array) -> pa.Array:
        return read_pages(pages, list_class)

    # Spark repeats a deterministic function for each filter over its parts.
    return _parts.asNondeterministic()(html)
