"""Incremental ingestion with Structured Streaming.

New release pages and price-file lines land as Parquet files in a folder.
A file-source stream picks each file up once (its offsets live in the
checkpoint folder), and ``foreachBatch`` applies the batch jobs of this
package to every micro-batch.

Announcements depend on their page alone: each micro-batch writes its own
folder ``epoch=<id>``, and a batch that is replayed after a failure writes the
same folder again.  Events and bars gather rows of many batches: each batch is
merged into tables that are split into buckets by event key, and only the
buckets that it touches are rewritten.  The merges keep the first row by a
total order or the smallest value, so the result never depends on how the
input was split, in which order files arrived, or whether a batch was replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from inclusio.operators import announcements as ann_ops
from inclusio.operators.events import META_COLUMNS
from inclusio.sources.pages import parsed_pages
from inclusio.sources.prices import BAR_VALUES, EVENT_KEY, event_lines, merged_bars
from inclusio.sources.saved_tables import KeyedTable

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PRICE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("bar_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
])


def _stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _write_epoch(df: DataFrame, table_dir: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch_id}")


def _run(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- announcements -------------------------------------------------------

def start_announcement_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append the announcement rows of newly arrived pages to the table.
    A page's rows depend on that page alone, so each batch is final."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(ann_ops.announcements_from_pages(batch), table_dir, epoch_id)

    return _run(_stream(spark, source_dir, PAGE_SCHEMA, files_per_batch), handle, checkpoint_dir, available_now)


def read_announcement_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The announcement table written by the stream."""
    return spark.read.parquet(table_dir).select(*ann_ops.ANNOUNCEMENT_COLUMNS)


# --- one record per addition event --------------------------------------

def event_contributions(pages: DataFrame) -> DataFrame:
    """Per (event key, page): the page's first addition row for the key,
    its metadata and the page's number of addition rows with the key."""
    adds = ann_ops.additions(ann_ops.announcements_from_parts(parsed_pages(pages)))
    order = F.struct("row_pos")
    return (
        adds.where(F.col("ticker").isNotNull() & F.col("announced").isNotNull() & F.col("effective").isNotNull())
        .groupBy(*EVENT_KEY, "page_id")
        .agg(F.min_by(F.struct(*META_COLUMNS), order).alias("m"), F.min("row_pos").alias("row_pos"),
             F.count(F.lit(1)).alias("n_rows"))
        .select(*EVENT_KEY, "page_id", "row_pos", "m.*", "n_rows")
    )


def merge_event_records(contributions: DataFrame) -> DataFrame:
    """One current record per event key from per-page contributions; a page
    delivered in two batches counts once."""
    once = contributions.dropDuplicates([*EVENT_KEY, "page_id"])
    order = F.struct("page_id", "row_pos")
    return once.groupBy(*EVENT_KEY).agg(
        F.min_by(F.struct(*META_COLUMNS, "page_id"), order).alias("m"),
        F.sum("n_rows").alias("n_rows"),
    ).select(*EVENT_KEY, "m.*", "n_rows")


CONTRIBUTIONS = (
    "ticker string, announced date, effective date, page_id long, row_pos int, index_name string, sector string, event_type string, n_rows long"
)
EVENT_RECORDS = (
    "ticker string, announced date, effective date, index_name string, sector string, event_type string, page_id long, n_rows long"
)


def event_table(spark: SparkSession, table_dir: str, buckets: int = 64) -> KeyedTable:
    """The current record of each addition event."""
    return KeyedTable(spark, f"{table_dir}/events", EVENT_RECORDS, EVENT_KEY, buckets)


def start_event_upsert(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True, buckets: int = 64,
) -> StreamingQuery:
    """Merge the addition events of newly arrived pages into the event table.
    What each page adds to an event is kept beside it, so that a page counts
    once however often it arrives."""
    by_page = KeyedTable(spark, f"{table_dir}/pages", CONTRIBUTIONS, EVENT_KEY, buckets)
    table = event_table(spark, table_dir, buckets)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = event_contributions(batch).persist()
        by_page.update(new, lambda old: old.unionByName(new).dropDuplicates([*EVENT_KEY, "page_id"]))
        table.update(new, lambda _: merge_event_records(by_page.near(new)))
        new.unpersist()

    return _run(_stream(spark, source_dir, PAGE_SCHEMA, files_per_batch), handle, checkpoint_dir, available_now)


# --- price lines ----------------------------------------------------------

BARS = (
    "ticker string, announced date, effective date, date date, open double, high double, low double, close double, volume long, dividends double"
)


def bar_table(spark: SparkSession, table_dir: str, buckets: int = 64) -> KeyedTable:
    """The event bars that have arrived so far."""
    return KeyedTable(spark, f"{table_dir}/bars", BARS, EVENT_KEY, buckets)


def _merged_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*EVENT_KEY, "date").agg(*[F.min(c).alias(c) for c in BAR_VALUES])


def start_price_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, available_now: bool = True, buckets: int = 64,
) -> StreamingQuery:
    """Upsert arriving price lines into the event bar table.  Bars with one
    event key and date merge column by column into the smallest value, as in
    the batch ingest, so repeated lines and arrival order change nothing."""
    table = bar_table(spark, table_dir, buckets)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = merged_bars(event_lines(batch)).persist()
        table.update(new, lambda old: _merged_bars(old.unionByName(new)))
        new.unpersist()

    return _run(_stream(spark, source_dir, PRICE_LINE_SCHEMA, files_per_batch), handle, checkpoint_dir, available_now)
