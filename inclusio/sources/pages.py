"""Stored web pages: parsed parts, listing links, fetch manifest and
duplicate report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inclusio.functions.html_pages import DEFAULT_LIST_CLASS, page_parts


def parsed_pages(pages: DataFrame, list_class: str = DEFAULT_LIST_CLASS) -> DataFrame:
    """page_id, url, fetched_at and the raw parts of each page.

    The html column is read once here; downstream jobs use only the small
    extracted arrays, so the page text never travels through a shuffle.
    """
    return pages.select(
        "page_id", "url", "fetched_at", page_parts(F.col("html"), list_class).alias("p")
    ).select("page_id", "url", "fetched_at", "p.*")


def listing_links(pages: DataFrame, list_class: str = DEFAULT_LIST_CLASS) -> DataFrame:
    """One row per link of the first list of the given class on each page,
    in document order (0-based link_pos); repeats stay."""
    parts = parsed_pages(pages, list_class).where(F.col("has_list"))
    return parts.select("page_id", F.posexplode("links").alias("link_pos", "href")).select(
        "page_id", F.col("link_pos").cast("int"), "href"
    )


def page_manifest(
    pages: DataFrame,
    start: date | str = "2020-01-01",
    end: date | str = "2024-12-31",
    list_class: str = DEFAULT_LIST_CLASS,
) -> DataFrame:
    """Release addresses to fetch per year, and whether each is stored.

    A listing page belongs to year y when its url carries the query
    parameter ``year=y``; years run from year(start) to year(end).
    """
    years = F.sequence(F.year(F.lit(str(start)).cast("date")), F.year(F.lit(str(end)).cast("date")))
    year_of_url = F.regexp_extract(F.col("url"), r"[?&]year=(\d+)(?:&|#|$)", 1)
    listing = (
        parsed_pages(pages, list_class)
        .where(F.col("has_list"))
        .withColumn("year", F.when(year_of_url != "", year_of_url.cast("int")))
        .where(F.array_contains(years, F.col("year")))
        .select("year", F.explode("links").alias("href"))
        .distinct()
        .withColumn("printable_url", F.concat(F.col("href"), F.lit("?printable=1")))
    )
    # Each entry is looked up under both of its addresses in one join with
    # the stored urls, so the pages are parsed once.
    candidates = listing.select("year", "href", "printable_url", F.explode(F.array("href", "printable_url")).alias("url"))
    stored = pages.select("url").distinct().withColumn("_hit", F.lit(True))
    return (
        candidates.join(stored, "url", "left")
        .groupBy("year", "href", "printable_url")
        .agg(F.coalesce(F.max("_hit"), F.lit(False)).alias("stored"))
        .select("year", "href", "printable_url", "stored")
    )


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Urls stored under two or more page ids, with whether all copies are
    byte-identical and the first and last fetch times."""
    return (
        pages.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("n_pages"),
            F.sort_array(F.collect_list("page_id")).alias("page_ids"),
            (F.count_distinct(F.sha2(F.col("html"), 256)) == 1).alias("same_html"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .where(F.col("n_pages") >= 2)
    )


# DuckDB statement of the duplicate report over the stored pages table.
DUPLICATE_PAGES_SQL = """
SELECT url, count(*) AS n_pages, list_sort(list(page_id)) AS page_ids,
       count(DISTINCT md5(html)) = 1 AS same_html,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM release_pages GROUP BY url HAVING count(*) >= 2
"""
