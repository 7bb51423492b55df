"""Delivered CSV files: per-event and per-fund price files and the rate
series, read into the same shapes as the stored tables.

Price files are named ``TICKER_yyyymmdd_yyyymmdd_Price_Data.csv`` (the name
carries the event key) or ``FUND_Price_Data.csv``, and start with a header
line.  Files written by different tools may order or name their columns
differently, so columns are matched by header name per file, never by
position: Spark's CSV reader takes one header for a whole scan, so the
files are read as text and each file's own first line is its header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Header names of a price file and the price-line columns they fill.
PRICE_CSV_COLUMNS = {
    "Date": "bar_time",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}

# Header names every usable price file must have.
REQUIRED_PRICE_HEADERS = ["Date", "Open", "High", "Low", "Close", "Volume"]

PRICE_FILE_PATTERN = "*_Price_Data.csv"


def _file_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Every line of the matching files under ``folder`` with its file name
    and its position: the byte offset of the split it was read from, then
    the order within that split."""
    raw = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(folder)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_pos"),
        F.col("value"),
    )


def _fields(line: Column) -> Column:
    """Cells of a line, cut at the commas outside quotes; quotes around a cell
    are taken off and doubled ones inside it read as one."""
    def cell(text: Column) -> Column:
        plain = F.trim(text)
        return F.when(plain.rlike('(?s)^".*"$'), F.replace(F.substring(plain, F.lit(2), F.length(plain) - 2), F.lit('""'), F.lit('"'))).otherwise(plain)

    return F.transform(F.split(line, ',(?=(?:[^"]*"[^"]*")*[^"]*$)'), cell)


def price_csv_headers(
    spark: SparkSession, folder: str, pattern: str = PRICE_FILE_PATTERN,
    required: Sequence[str] = REQUIRED_PRICE_HEADERS,
) -> DataFrame:
    """One row per file: file_path, file_name, its header names and the
    required headers it lacks (in the order given)."""
    lines = _file_lines(spark, folder, pattern)
    first = lines.groupBy("file_path", "file_name").agg(F.min_by("value", "_pos").alias("_header"))
    header = _fields(F.col("_header"))
    missing = F.filter(F.array(*[F.lit(h) for h in required]), lambda h: ~F.array_contains(header, h))
    return first.select("file_path", "file_name", header.alias("headers"), missing.alias("missing"))


def read_price_csv_folder(
    spark: SparkSession, folder: str, pattern: str = PRICE_FILE_PATTERN,
    required: Sequence[str] | None = REQUIRED_PRICE_HEADERS,
) -> DataFrame:
    """Price lines of every matching file under ``folder`` in the shape of
    the stored price-line table: file_name, line_no (1 for the first line
    after the header), bar_time, open, high, low, close, volume,
    dividends, stock_splits.

    Each file's first line is its header and cells are matched to it by
    name; a column the file lacks is null.  Files whose header lacks one
    of ``required`` are left out (``price_csv_headers`` reports them).
    Empty cells are null.  The lines are grouped by file once, to number
    them and to attach the header; one file holds one event's bars.
    """
    lines = _file_lines(spark, folder, pattern)
    in_file = Window.partitionBy("file_path").orderBy("_pos")
    numbered = lines.withColumn("_n", F.row_number().over(in_file)).withColumn(
        "_header", F.first("value").over(in_file.rowsBetween(Window.unboundedPreceding, 0))
    )
    header = _fields(F.col("_header"))
    rows = numbered.where((F.col("_n") > 1) & (F.trim("value") != "")).select(
        "file_name", (F.col("_n") - 1).cast("int").alias("line_no"), header.alias("_h"), _fields(F.col("value")).alias("_f")
    )
    if required:
        ok = F.lit(True)
        for h in required:
            ok = ok & F.array_contains(F.col("_h"), h)
        rows = rows.where(ok)

    def cell(name: str) -> Column:
        pos = F.array_position(F.col("_h"), name).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("_f"), pos))

    out = [F.col("file_name"), F.col("line_no"), F.nullif(cell("Date"), F.lit("")).alias("bar_time")]
    for name, col in PRICE_CSV_COLUMNS.items():
        if col == "bar_time":
            continue
        value = F.nullif(cell(name), F.lit("")).try_cast("double")
        out.append((value.cast("bigint") if col == "volume" else value).alias(col))
    return rows.select(*out)


def read_rate_csv(spark: SparkSession, path: str) -> DataFrame:
    """An overnight rate CSV with header ``DATE,SOFR`` (percent per year,
    ``.`` when not published) as the stored rate table: obs_date, sofr,
    both text, to be cleaned by ``rate_series``."""
    raw = spark.read.option("header", "true").schema("DATE string, SOFR string").csv(path)
    return raw.select(F.col("DATE").alias("obs_date"), F.col("SOFR").alias("sofr"))
