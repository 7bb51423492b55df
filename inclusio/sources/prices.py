"""Per-event and per-fund price files to typed bar tables.

The raw tables hold one row per line of a delivered CSV file.  A bar's
event key comes from its file name and its trade date is the UTC date of
its bar time.  Repeated lines (a file delivered twice, a line written
twice) merge column by column: the non-null value wins, the smallest on
a conflict, so the result never depends on delivery order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inclusio.functions.dates import (
    PRICE_FILE_SUFFIX,
    bar_instant,
    decode_price_file_name,
    event_key_columns,
    local_bar_date,
    utc_bar_date,
)

EVENT_KEY = ["ticker", "announced", "effective"]
BAR_VALUES = ["open", "high", "low", "close", "volume", "dividends"]
DEFAULT_REQUIRED = ["open", "high", "low", "close", "volume"]

#: Price lines that one task merges, about.
TASK_LINES = 1_000_000


def price_file_names(lines: DataFrame) -> DataFrame:
    """Each distinct file name decoded into its event key, or the reason it
    is unusable ('suffix', 'parts' or 'date')."""
    names = lines.select("file_name").distinct()
    return names.select("file_name", decode_price_file_name(F.col("file_name")).alias("k")).select(
        "file_name", "k.ticker", "k.announced", "k.effective",
        F.col("k.reason").isNull().alias("valid"), F.col("k.reason").alias("reason"),
    )


def event_lines(lines: DataFrame) -> DataFrame:
    """Lines of valid price files with the event key from their file's name.

    The key is exploded from an array of one, so that its dates are read once for
    each line: Spark would repeat them for the filter and for every later use."""
    three_parts, key = event_key_columns(F.col("file_name"))
    keyed = lines.where(three_parts).select(F.explode(F.array(F.struct(*key))).alias("key"), "bar_time", *BAR_VALUES)
    return keyed.where("key.announced is not null and key.effective is not null").select("key.*", "bar_time", *BAR_VALUES)


def merged_bars(lines: DataFrame) -> DataFrame:
    """One row per event key and UTC trade date of ``event_lines``: the non-null
    (smallest) value of each column over repeated lines.  Lines whose bar time
    does not parse are left out."""
    aggs = [F.min(c).alias(c) for c in BAR_VALUES]
    dated = lines.withColumn("date", utc_bar_date(F.col("bar_time"))).groupBy(*EVENT_KEY, "date").agg(F.count("date").alias("_n"), *aggs)
    return dated.where(F.col("_n") > 0).select(*EVENT_KEY, "date", *BAR_VALUES)


def event_price_ingest(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Typed, deduplicated bars keyed by (ticker, announced, effective, date),
    in ``partitions`` partitions by event key if given.

    The lines are hash-partitioned by event key before their times are parsed,
    so parsing is spread evenly however the lines are stored.  That one exchange
    also serves the merge (its keys include the event key), the join to event
    windows and every per-event window function downstream.
    """
    return merged_bars(event_lines(lines).repartition(*([partitions] if partitions else []), *EVENT_KEY))


def merge_partitions(lines: DataFrame) -> int:
    """Partitions for the merge of these lines, in proportion to their number.

    Left alone, Spark sizes partitions by their compressed bytes.  Lines of one
    file differ little, so a task would get many millions of them, and its table
    of merged bars would outgrow its memory."""
    least = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, lines.count() // TASK_LINES + 1)


def required_columns_check(lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Files in which a required column is null on every line."""
    required = list(required or DEFAULT_REQUIRED)
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.count(c).alias(f"has_{c}") for c in required]
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"has_{c}") == 0, F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    return (
        per_file.select("file_name", missing.alias("missing"), "n_lines")
        .where(F.size("missing") > 0)
    )


def utc_bar_dates(*line_tables: DataFrame) -> DataFrame:
    """Each distinct bar time text with its written date and UTC date."""
    texts = None
    for t in line_tables:
        part = t.select("bar_time")
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.distinct()
    local = local_bar_date(F.col("bar_time"))
    utc = utc_bar_date(F.col("bar_time"))
    return texts.select(
        "bar_time", local.alias("local_date"), utc.alias("utc_date"),
        F.when(bar_instant(F.col("bar_time")).isNotNull(), local != utc).alias("shifted"),
    )


def benchmark_bars(etf_lines: DataFrame) -> DataFrame:
    """Fund bars keyed by (etf, date); etf is the file name before the
    price-file suffix.  Repeated rows merge as for event bars."""
    etf = F.left(F.col("file_name"), F.length("file_name") - F.lit(len(PRICE_FILE_SUFFIX)))
    keyed = etf_lines.where(F.col("file_name").endswith(PRICE_FILE_SUFFIX)).select(
        etf.alias("etf"), utc_bar_date(F.col("bar_time")).alias("date"), "open", "high", "low", "close", "volume"
    ).where(F.col("date").isNotNull())
    return keyed.groupBy("etf", "date").agg(
        F.min("open").alias("bench_open"),
        F.min("high").alias("bench_high"),
        F.min("low").alias("bench_low"),
        F.min("close").alias("bench_close"),
        F.min("volume").alias("bench_volume"),
    )


def mapped_funds(index_map: DataFrame) -> DataFrame:
    """Distinct benchmark funds of the index map, 'Skip' left out."""
    return index_map.where(F.col("etf") != "Skip").select("etf").distinct()


def benchmark_slice(
    bench: DataFrame, index_map: DataFrame, start: date | str = "2020-01-01", end: date | str = "2024-12-31"
) -> DataFrame:
    """Fund bars of the mapped funds with start <= date < end."""
    window = (F.col("date") >= F.lit(str(start)).cast("date")) & (F.col("date") < F.lit(str(end)).cast("date"))
    return bench.where(window).join(F.broadcast(mapped_funds(index_map)), "etf", "left_semi")


def ticker_coverage(bars: DataFrame) -> DataFrame:
    """Per ticker: first and last bar date, distinct dates, events and rows."""
    return bars.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_dates"),
        F.count_distinct(*EVENT_KEY[1:]).alias("n_events"),
        F.count(F.lit(1)).alias("n_bar_rows"),
    )


# DuckDB statements of what the jobs above return, over views named after
# the stored tables; the tests compare each job with its statement.

_DECODED_NAMES_SQL = """
  SELECT file_name,
         CASE WHEN NOT ends_with(file_name, '_Price_Data.csv') THEN 'suffix'
              WHEN len(string_split(stem, '_')) <> 3 THEN 'parts'
              WHEN NOT regexp_full_match(string_split(stem, '_')[2], '[0-9]{8}')
                OR NOT regexp_full_match(string_split(stem, '_')[3], '[0-9]{8}')
                OR try_strptime(string_split(stem, '_')[2], '%Y%m%d') IS NULL
                OR try_strptime(string_split(stem, '_')[3], '%Y%m%d') IS NULL THEN 'date'
         END AS reason,
         string_split(stem, '_') AS parts
  FROM (SELECT DISTINCT file_name, left(file_name, length(file_name) - 15) AS stem FROM price_files)
"""

PRICE_FILE_NAMES_SQL = f"""
WITH d AS ({_DECODED_NAMES_SQL})
SELECT file_name,
       CASE WHEN reason IS NULL THEN parts[1] END AS ticker,
       CASE WHEN reason IS NULL THEN CAST(strptime(parts[2], '%Y%m%d') AS DATE) END AS announced,
       CASE WHEN reason IS NULL THEN CAST(strptime(parts[3], '%Y%m%d') AS DATE) END AS effective,
       reason IS NULL AS valid,
       reason
FROM d
"""

_UTC_DATE_SQL = """CASE WHEN regexp_full_match(bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
    THEN DATE '1970-01-01' + CAST(floor(epoch(try_strptime(bar_time, '%Y-%m-%d %H:%M:%S%z')) / 86400) AS INTEGER) END"""

MERGED_EVENT_BARS_SQL = f"""
WITH d AS ({_DECODED_NAMES_SQL}),
lines AS (
  SELECT d.parts[1] AS ticker,
         CAST(strptime(d.parts[2], '%Y%m%d') AS DATE) AS announced,
         CAST(strptime(d.parts[3], '%Y%m%d') AS DATE) AS effective,
         {_UTC_DATE_SQL} AS date,
         p.open, p.high, p.low, p.close, p.volume, p.dividends
  FROM price_files p JOIN d ON p.file_name = d.file_name
  WHERE d.reason IS NULL
)
SELECT ticker, announced, effective, date,
       min(open) AS open, min(high) AS high, min(low) AS low, min(close) AS close,
       min(volume) AS volume, min(dividends) AS dividends
FROM lines WHERE date IS NOT NULL
GROUP BY ALL
"""

FILES_MISSING_COLUMNS_SQL = """
SELECT file_name, missing, n_lines FROM (
  SELECT file_name,
         list_filter([CASE WHEN count(open) = 0 THEN 'open' END, CASE WHEN count(high) = 0 THEN 'high' END,
                      CASE WHEN count(low) = 0 THEN 'low' END, CASE WHEN count(close) = 0 THEN 'close' END,
                      CASE WHEN count(volume) = 0 THEN 'volume' END], lambda x: x IS NOT NULL) AS missing,
         count(*) AS n_lines
  FROM price_files GROUP BY file_name)
WHERE len(missing) > 0
"""

BAR_TIME_DATES_SQL = f"""
WITH t AS (SELECT bar_time FROM price_files UNION SELECT bar_time FROM etf_price_files),
x AS (SELECT bar_time, {_UTC_DATE_SQL} AS utc_date FROM t)
SELECT bar_time,
       CASE WHEN utc_date IS NOT NULL THEN CAST(strptime(left(bar_time, 10), '%Y-%m-%d') AS DATE) END AS local_date,
       utc_date,
       CASE WHEN utc_date IS NOT NULL THEN CAST(strptime(left(bar_time, 10), '%Y-%m-%d') AS DATE) <> utc_date END AS shifted
FROM x
"""

FUND_BARS_SQL = f"""
SELECT left(file_name, length(file_name) - 15) AS etf, {_UTC_DATE_SQL} AS date,
       min(open) AS bench_open, min(high) AS bench_high, min(low) AS bench_low,
       min(close) AS bench_close, min(volume) AS bench_volume
FROM etf_price_files
WHERE ends_with(file_name, '_Price_Data.csv') AND {_UTC_DATE_SQL} IS NOT NULL
GROUP BY ALL
"""

MAPPED_FUND_BARS_SQL = f"""
SELECT b.* FROM ({FUND_BARS_SQL}) b
WHERE b.date >= DATE '2020-01-01' AND b.date < DATE '2024-12-31'
  AND b.etf IN (SELECT etf FROM index_benchmarks WHERE etf <> 'Skip')
"""

TICKER_COVERAGE_SQL = f"""
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates,
       count(DISTINCT (announced, effective)) AS n_events, count(*) AS n_bar_rows
FROM ({MERGED_EVENT_BARS_SQL})
GROUP BY ticker
"""


def price_conflicts(bars: DataFrame) -> DataFrame:
    """Ticker dates for which two or more events have a bar and these bars
    differ in a price or in volume.  Nulls never differ from anything."""
    fields = ("open", "high", "low", "close", "volume")
    differs = F.array(*(F.when(F.min(f) != F.max(f), F.lit(f)) for f in fields))
    days = bars.groupBy("ticker", "date").agg(
        F.count("*").alias("n_events"),
        F.array_compact(differs).alias("fields"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return days.where((F.col("n_events") > 1) & (F.size("fields") > 0))
