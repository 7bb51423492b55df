"""Release pages to typed index-change announcements.

The page parse (one Python pass per page) gives raw header and cell
arrays; everything here is Spark expressions over those arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inclusio.functions.dates import parse_event_date
from inclusio.sources.pages import parsed_pages

# Header spellings that the release tables use for the same column.
HEADER_RENAMES = {
    "GICSSector": "GICS Sector",
    "GICS Sub-Industry": "GICS Sector",
    "EffectiveDate": "Effective Date",
}

# Table headers and the announcement columns they fill.
KNOWN_HEADERS = {
    "Effective Date": "effective_text",
    "Index Name": "index_text",
    "Action": "action",
    "Company Name": "company",
    "Ticker": "ticker",
    "GICS Sector": "sector",
}

# Headers a table must hold to be read as an index-change table.
REQUIRED_HEADERS = ["Effective Date", "Index Name", "Action", "Ticker", "GICS Sector"]

UNKNOWN_DATE = "Unknown Date"
INDEX_REVIEW = "Index Review"
CORPORATE_ACTION = "Corporate Action"

ANNOUNCEMENT_COLUMNS = [
    "page_id", "row_pos", "announced", "effective", "index_name", "action", "company",
    "ticker", "sector", "event_type", "notice_days", "extra",
]


def _renamed(headers: Column) -> Column:
    def rename(h: Column) -> Column:
        out = None
        for old, new in HEADER_RENAMES.items():
            out = (F.when(h == old, F.lit(new)) if out is None else out.when(h == old, F.lit(new)))
        return out.otherwise(h)

    return F.transform(headers, rename)


def table_rows(parts: DataFrame, *carried: str) -> DataFrame:
    """page_id, row_pos (1-based after the header), headers, cells for each
    later ``tr`` of each page's first table, and the page's ``carried``
    columns."""
    with_table = parts.where(F.col("has_table") & (F.size("table_rows") > 1))
    return with_table.select(
        "page_id",
        *carried,
        F.col("table_rows")[0].alias("headers"),
        F.posexplode(F.slice("table_rows", 2, F.size("table_rows") - 1)).alias("pos", "cells"),
    ).select("page_id", (F.col("pos") + 1).cast("int").alias("row_pos"), "headers", "cells", *carried)


def announcement_table_rows(pages: DataFrame) -> DataFrame:
    return table_rows(parsed_pages(pages))


def table_headers(parts: DataFrame) -> DataFrame:
    """Normalised header of each page that has a table (header-only too)."""
    headers = _renamed(F.coalesce(F.get("table_rows", F.lit(0)), F.array().cast("array<string>")))
    known = F.lit(True)
    for h in REQUIRED_HEADERS:
        known = known & F.array_contains(headers, h)
    return parts.where(F.col("has_table")).select(
        "page_id", headers.alias("headers"), F.size(headers).cast("int").alias("n_columns"), known.alias("known")
    )


def page_table_headers(pages: DataFrame) -> DataFrame:
    return table_headers(parsed_pages(pages))


def with_event_info(parts: DataFrame) -> DataFrame:
    """Parsed pages with their announcement date text (never null), its date
    and the event type."""
    dated = parts.withColumn("date_text", F.coalesce(F.col("date_text"), F.lit(UNKNOWN_DATE)))
    return dated.withColumns({
        "announced": parse_event_date(F.col("date_text")),
        "event_type": F.when(F.col("is_review"), F.lit(INDEX_REVIEW)).otherwise(F.lit(CORPORATE_ACTION)),
    })


def event_info(parts: DataFrame) -> DataFrame:
    """Announcement date text, parsed date and event type of each page
    that has a table."""
    return with_event_info(parts).where(F.col("has_table")).select("page_id", "date_text", "announced", "event_type")


def page_event_info(pages: DataFrame) -> DataFrame:
    return event_info(parsed_pages(pages))


def short_rows(rows: DataFrame) -> DataFrame:
    """Rows whose cell count differs from the header's (quarantined)."""
    return rows.where(F.size("cells") != F.size("headers")).select(
        "page_id", "row_pos",
        F.size("cells").cast("int").alias("n_cells"),
        F.size("headers").cast("int").alias("n_headers"),
        "cells",
    )


def short_table_rows(pages: DataFrame) -> DataFrame:
    return short_rows(announcement_table_rows(pages))


def _cell_of(headers: Column, cells: Column, name: str) -> Column:
    pos = F.array_position(headers, name)
    return F.when(pos > 0, F.element_at(cells, pos.cast("int")))


def _extra(headers: Column, cells: Column) -> Column:
    """Map of the headers outside KNOWN_HEADERS to their first cell."""
    pairs = F.arrays_zip(headers.alias("h"), cells.alias("c"))
    known = F.array(*[F.lit(h) for h in KNOWN_HEADERS])
    kept = F.filter(
        pairs,
        lambda x, i: (F.array_position(headers, x["h"]) == i + 1) & ~F.array_contains(known, x["h"]),
    )
    entries = F.transform(kept, lambda x: F.struct(x["h"].alias("key"), x["c"].alias("value")))
    return F.map_from_entries(entries)


def _typed_rows(parts: DataFrame) -> DataFrame:
    """Announcements from parsed pages, with the date texts they were read from."""
    rows = table_rows(with_event_info(parts), "date_text", "announced", "event_type")
    kept = rows.where(F.size("cells") == F.size("headers")).withColumn("headers", _renamed(F.col("headers")))
    cols = [_cell_of(F.col("headers"), F.col("cells"), h).alias(c) for h, c in KNOWN_HEADERS.items()]
    typed = kept.select("page_id", "row_pos", "date_text", "announced", "event_type", *cols, _extra(F.col("headers"), F.col("cells")).alias("extra"))
    page_order = Window.partitionBy("page_id").orderBy("row_pos").rowsBetween(Window.unboundedPreceding, 0)
    filled = typed.withColumn(
        "effective_text", F.last(F.nullif(F.col("effective_text"), F.lit("")), ignorenulls=True).over(page_order)
    ).withColumn(
        "index_name", F.last(F.nullif(F.col("index_text"), F.lit("")), ignorenulls=True).over(page_order)
    )
    return filled.withColumn("effective", parse_event_date(F.col("effective_text")))


def announcements_from_parts(parts: DataFrame) -> DataFrame:
    """Typed announcements from parsed pages (see ``announcements_from_pages``)."""
    return _typed_rows(parts).select(
        "page_id", "row_pos", "announced", "effective", "index_name", "action", "company", "ticker", "sector",
        "event_type",
        (F.datediff("effective", "announced") + 1).cast("int").alias("notice_days"),
        "extra",
    )


def announcements_from_pages(pages: DataFrame) -> DataFrame:
    """Turn stored release pages into typed index-change announcements.

    Rows come from each page's first table; rows whose cell count differs
    from the header's are left out before blank effective-date and index
    cells take the previous kept row's value on the same page.  The
    announcement date comes from the page's date span, the event type from
    the phrase marking a quarterly review.
    """
    return announcements_from_parts(parsed_pages(pages))


def additions(announcements: DataFrame) -> DataFrame:
    """Announcement rows that add a stock to an index (action exactly 'Addition')."""
    return announcements.where(F.col("action") == "Addition")


def date_faults(parts: DataFrame) -> DataFrame:
    """One row per addition and date column that could not be read, with the
    text that failed (after blank cells took the text above)."""
    rows = additions(_typed_rows(parts))
    dates = F.array(*(
        F.struct(F.lit(field).alias("field"), F.col(text).alias("date_text"), F.col(field).isNull().alias("failed"))
        for field, text in (("announced", "date_text"), ("effective", "effective_text"))
    ))
    return rows.select("page_id", "row_pos", "ticker", F.explode(dates).alias("d")).where("d.failed").select(
        "page_id", "row_pos", "ticker", "d.field", F.trim("d.date_text").alias("date_text")
    )


def strict_additions(pages: DataFrame) -> DataFrame:
    """The additions, for loads that refuse unreadable dates: raises
    ValueError, naming one of them, if :func:`date_faults` has any row."""
    fault = date_faults(parsed_pages(pages)).first()
    if fault:
        raise ValueError(f"unreadable date in an addition: {fault.asDict()}")
    return additions(announcements_from_pages(pages))


def pages_without_table(parts: DataFrame) -> DataFrame:
    """Release pages (pages without a list of links) that hold no table."""
    return parts.where(~F.col("has_table") & ~F.col("has_list")).select("page_id", "url", "fetched_at")


def date_text_report(parts: DataFrame) -> DataFrame:
    """Each distinct date text of the date spans and effective-date cells,
    how it parses and how often it occurs."""
    spans = event_info(parts).select("date_text")
    rows = table_rows(parts).where(F.size("cells") == F.size("headers"))
    cells = rows.select(_cell_of(_renamed(F.col("headers")), F.col("cells"), "Effective Date").alias("date_text"))
    texts = spans.unionByName(cells).where(F.col("date_text").isNotNull() & (F.col("date_text") != ""))
    return texts.groupBy("date_text").agg(F.count(F.lit(1)).alias("n")).select(
        "date_text", parse_event_date(F.col("date_text")).alias("parsed"), "n"
    )


def announcement_dates_parse(pages: DataFrame) -> DataFrame:
    return date_text_report(parsed_pages(pages))
