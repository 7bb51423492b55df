"""Page reading and announcement extraction on small hand-built pages.

All pages here are made up for the tests; they carry the irregularities
that stored release pages show (renamed and bold headers, extra columns,
blank cells to fill from above, short rows, padded cells, entities,
decoy phrases, a second table, nested lists)."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc

import pyarrow as pa
import pytest

from inclusio.functions import html_pages
from inclusio.functions.html_pages import read_page, read_pages
from inclusio.operators import announcements as ann
from inclusio.sources import pages as page_src

LIST_CLASS = "wd_layout-simple wd_item_list"

RELEASE = """<html><body>
<p>Index house <span class="xn-chron"> Sept. 19, 2022 </span> announces changes
as part of the Quarterly <b>Rebalance</b>.</p>
<table>
<tr><td>EffectiveDate</td><td><b>Index Name</b></td><td>Action</td><td>Company Name</td><td>Ticker</td>
    <td>GICS<br>Sector</td><td>Notes</td><td>Notes</td></tr>
<tr><td>Sept. 26, 2022</td><td>S&amp;P 500</td><td>Addition</td><td>Caf&eacute; Co</td><td> CAFE </td>
    <td>Consumer</td><td>first</td><td>second</td></tr>
<tr><td>&nbsp;</td><td></td><td>Deletion</td><td>Old Co</td><td>OLD</td><td>Energy</td><td>x</td><td>y</td></tr>
<tr><td>9/26/2022</td><td>S&amp;P 500</td><td>Addition</td><td>Short Row</td></tr>
<tr><td>TBD</td><td>S&amp;P MidCap 400</td><td>Addition</td><td>Late Co</td><td>LATE</td><td>Tech</td>
    <td></td><td></td></tr>
<tr><td></td><td></td><td>Addition</td><td>Fill Co</td><td>FILL</td><td>Tech</td><td></td><td></td></tr>
</table>
<table><tr><td>unrelated</td></tr><tr><td>table</td></tr></table>
</body></html>"""

DECOY = """<html><body><span class="xn-chron">March 4, 2022</span>
<p>Not a quarterly rebalancing.</p>
<table><tr><th>Effective Date</th><td>Index Name</td><td>Action</td><td>Ticker</td><td>GICS Sub-Industry</td></tr>
<tr><td></td><td>S&amp;P SmallCap 600</td><td>Addition</td><td>LEAD</td><td>Health</td></tr>
<tr><td>2022-03-10</td><td>S&amp;P SmallCap 600</td><td>Addition</td><td>NEXT</td><td>Health</td></tr>
</table></body></html>"""

HEADER_ONLY = """<html><body><table><tr><td>Effective Date</td><td>Index Name</td></tr></table></body></html>"""

LISTING = f"""<html><body>
<ul class="nav"><li><a href="/skip">nav</a></li></ul>
<ul class="{LIST_CLASS}">
  <li><a href="https://x.example/a?x=1&amp;y=2">A</a></li>
  <li><a name="no-href">none</a></li>
  <li><ul class="inner"><li><a href="https://x.example/b">B</a></li></ul></li>
  <li><a href="https://x.example/a?x=1&amp;y=2">A again</a></li>
</ul>
<ul class="{LIST_CLASS}"><li><a href="https://x.example/second-list">later list</a></li></ul>
</body></html>"""


def test_read_page_release():
    parts = read_page(RELEASE)
    assert parts["has_table"] and not parts["has_list"]
    rows = parts["table_rows"]
    assert rows[0] == ["EffectiveDate", "Index Name", "Action", "Company Name", "Ticker", "GICSSector", "Notes", "Notes"]
    assert rows[1][:5] == ["Sept. 26, 2022", "S&P 500", "Addition", "Café Co", "CAFE"]
    assert rows[2][:2] == ["", ""]  # &nbsp; strips to nothing
    assert len(rows) == 6  # the second table is ignored
    assert parts["date_text"] == "Sept. 19, 2022"
    assert parts["is_review"] is True


def test_read_page_decoy_and_th_header():
    parts = read_page(DECOY)
    assert parts["is_review"] is False
    assert parts["table_rows"][0] == ["Index Name", "Action", "Ticker", "GICS Sub-Industry"]


def test_read_page_listing_and_empty():
    parts = read_page(LISTING)
    assert parts["has_list"] and not parts["has_table"]
    assert parts["links"] == ["https://x.example/a?x=1&y=2", "https://x.example/b", "https://x.example/a?x=1&y=2"]
    empty = read_page(None)
    assert not empty["has_table"] and not empty["has_list"] and empty["date_text"] is None


def _pages(spark):
    rows = [
        (1, "https://x.example/r1?printable=1", RELEASE),
        (2, "https://x.example/r2?printable=1", DECOY),
        (3, "https://x.example/h?printable=1", HEADER_ONLY),
        (4, "https://x.example/list?year=2022", LISTING),
        (5, "https://x.example/r1?printable=1", RELEASE),  # the same page stored twice
    ]
    return spark.createDataFrame(
        [(i, u, h, dt.datetime(2022, 9, 20)) for i, u, h in rows],
        "page_id bigint, url string, html string, fetched_at timestamp",
    )


def test_announcements_from_pages(spark):
    out = ann.announcements_from_pages(_pages(spark)).where("page_id in (1, 2)").orderBy("page_id", "row_pos")
    got = [r.asDict() for r in out.collect()]
    # page 2's th header cell is ignored, so its 5-cell rows are all short
    assert [(r["page_id"], r["row_pos"]) for r in got] == [(1, 1), (1, 2), (1, 4), (1, 5)]
    first, deletion, tbd, filled = got
    assert first["announced"] == dt.date(2022, 9, 19) and first["effective"] == dt.date(2022, 9, 26)
    assert first["index_name"] == "S&P 500" and first["ticker"] == "CAFE" and first["sector"] == "Consumer"
    assert first["company"] == "Café Co" and first["event_type"] == "Index Review" and first["notice_days"] == 8
    assert first["extra"] == {"Notes": "first"}  # a repeated header keeps its first cell
    # blank cells repeat the row above; the short row 3 is dropped before the fill
    assert deletion["effective"] == dt.date(2022, 9, 26) and deletion["index_name"] == "S&P 500"
    assert tbd["effective"] is None and tbd["index_name"] == "S&P MidCap 400"
    assert filled["effective"] is None and filled["index_name"] == "S&P MidCap 400"


def test_short_rows_and_headers(spark):
    pages = _pages(spark)
    short = ann.short_table_rows(pages).orderBy("page_id").collect()
    assert sorted((r.page_id, r.row_pos, r.n_cells, r.n_headers) for r in short) == [
        (1, 3, 4, 8), (2, 1, 5, 4), (2, 2, 5, 4), (5, 3, 4, 8)
    ]
    heads = {r.page_id: r for r in ann.page_table_headers(pages).collect()}
    assert set(heads) == {1, 2, 3, 5}
    assert heads[1].headers[0] == "Effective Date" and heads[1].headers[5] == "GICS Sector" and heads[1].known
    assert not heads[2].known and heads[2].headers[-1] == "GICS Sector"
    assert heads[3].n_columns == 2 and not heads[3].known
    assert ann.announcement_table_rows(pages).where("page_id = 3").count() == 0


def test_page_event_info(spark):
    info = {r.page_id: r for r in ann.page_event_info(_pages(spark)).collect()}
    assert info[3].date_text == "Unknown Date" and info[3].announced is None
    assert info[1].date_text == "Sept. 19, 2022" and info[1].event_type == "Index Review"
    assert info[2].announced == dt.date(2022, 3, 4) and info[2].event_type == "Corporate Action"
    assert 4 not in info


def test_listing_links_and_manifest(spark):
    pages = _pages(spark)
    links = page_src.listing_links(pages).orderBy("link_pos").collect()
    assert [(r.page_id, r.link_pos, r.href) for r in links] == [
        (4, 0, "https://x.example/a?x=1&y=2"), (4, 1, "https://x.example/b"), (4, 2, "https://x.example/a?x=1&y=2")
    ]
    manifest = page_src.page_manifest(pages, "2021-06-01", "2023-01-01").orderBy("href").collect()
    assert [(r.year, r.href, r.stored) for r in manifest] == [
        (2022, "https://x.example/a?x=1&y=2", False), (2022, "https://x.example/b", False)
    ]
    assert page_src.page_manifest(pages, "2023-01-01", "2024-12-31").count() == 0


def test_duplicate_pages(spark):
    dup = page_src.duplicate_pages(_pages(spark)).collect()
    assert len(dup) == 1 and dup[0].page_ids == [1, 5] and dup[0].same_html and dup[0].n_pages == 2


def test_date_text_report(spark):
    rep = {r.date_text: r for r in ann.announcement_dates_parse(_pages(spark)).collect()}
    assert rep["Sept. 26, 2022"].parsed == dt.date(2022, 9, 26)
    assert rep["TBD"].parsed is None
    assert rep["Sept. 19, 2022"].n == 2  # both stored copies


def test_text_nodes_nested_tables_and_scripts():
    page = """<script>quarterly rebalance <table></script><table><tr><td>Name</td><td>Note</td></tr>
    <tr><td>A < B Corp</td><td>x<table><tr><td>in</td></tr></table>y</td><td>last</td></tr></table>"""
    got = read_page(page)
    assert got["table_rows"] == [["Name", "Note"], ["A < B Corp", "xiny", "last"], ["in"]]
    assert not got["is_review"]


def test_odd_pages(spark):
    table = lambda date, cells: f"<span class='xn-chron'>{date}</span><table><tr>{cells[0]}</tr><tr>{cells[1]}</tr></table>"
    head = "".join(f"<td>{h}</td>" for h in ("Effective Date", "Index Name", "Action", "Company Name", "Ticker", "GICS Sector"))
    row = "<td>TBD</td><td>S&P 500</td><td>Addition</td><td>C</td><td>T</td><td>S</td>"
    rows = [(1, "u1", "<table></table>"), (2, "u2", "no table"), (3, "u3", table("March 4,2022", (head, row)))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "timestamp'2022-01-01' AS fetched_at")
    assert {r.page_id: r.headers for r in ann.page_table_headers(pages).collect()}[1] == []
    parts = page_src.parsed_pages(pages)
    assert [r.page_id for r in ann.pages_without_table(parts).collect()] == [2]
    assert sorted((r.field, r.date_text) for r in ann.date_faults(parts).collect()) == [("announced", "March 4,2022"), ("effective", "TBD")]
    with pytest.raises(ValueError, match="unreadable date"):
        ann.strict_additions(pages)


def test_each_page_is_parsed_once(spark):
    pages = _pages(spark)
    for df in (ann.announcements_from_pages(pages), page_src.listing_links(pages), page_src.page_manifest(pages)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_memory_does_not_grow_with_the_pages_of_a_batch():
    # Made-up page.
    page = "<table><tr><td>Ticker</td></tr>" + "<tr><td>AAA</td><td>B</td></tr>" * 20 + "</table>"

    def peak(n):
        pages = pa.array([page] * n)
        tracemalloc.start()
        try:
            assert len(read_pages(pages)) == n
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(10)
    assert peak(2000) < 2 * peak(400)


# Made-up markup, plain and odd, to be put together in any order.
PIECES = [
    "<table>", "</table>", "<tr>", "</tr>", "<td>", "<td/>", "</td>", "<TD nowrap>", "a &amp; b ", " x < y", "&copy", "<br />",
    '<span class="a xn-chron" id="q">', "</span>", '<ul class="wd_layout-simple wd_item_list">', "</ul>", '<a href="/u?a=1">',
    '<a href="/u?a=1&amp;b=2">', "<!-- c -->", "<!-- a -- b -->", "<!DOCTYPE html>", '<script src="q">if(a<b){}</script>',
    "<script><!-- x --></script>", "<title>T &amp; <td></title>", "<title>T</title>", "<textarea><td></textarea>", "</", "quarterly rebal", "ance",
]


def test_plain_markup_is_read_as_by_the_parser(monkeypatch):
    draw = random.Random(3)
    pages = ["".join(draw.choices(PIECES, k=draw.randint(1, 14))) for _ in range(3000)]
    found = [read_page(page) for page in pages]
    monkeypatch.setattr(html_pages._PageReader, "read_plain", lambda self, html: 0)
    assert found == [read_page(page) for page in pages]


def test_release_page_needs_no_slow_parsing(monkeypatch):
    def feed(self, html):
        raise AssertionError(html)

    monkeypatch.setattr(html_pages.HTMLParser, "feed", feed)
    assert read_page('<!DOCTYPE html><script>if (a < b) {}</script><table class="c"><tr><td>A&amp;B<br/></td></tr></table>')["table_rows"] == [["A&B"]]
