"""Addition events: date windows, bars, metadata, per-event features and
the audit reports that match events against price files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inclusio.functions.dates import encode_price_file_name
from inclusio.operators.quantiles import exact_percentiles
from inclusio.sources.prices import EVENT_KEY, price_file_names

DEFAULT_AS_OF = "2025-01-15"

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]
META_COLUMNS = ["index_name", "sector", "event_type"]
FEATURE_COLUMNS = ["adv", "ret", "volatility"]

# Rolling frames count trading rows: the current row and 19 before it.
ROLLING_ROWS = 20


def event_window(*extra: str) -> Window:
    """Per-event window ordered by trade date."""
    return Window.partitionBy(*EVENT_KEY, *extra).orderBy("date")


def first_addition_rows(adds: DataFrame) -> DataFrame:
    """One row per complete event key: index, sector and type of its first
    addition row by (page_id, row_pos), that row's page_id, and n_rows."""
    order = F.struct("page_id", "row_pos")
    first = F.min_by(F.struct(*META_COLUMNS), order)
    return (
        adds.where(F.col("ticker").isNotNull() & F.col("announced").isNotNull() & F.col("effective").isNotNull())
        .groupBy(*EVENT_KEY)
        .agg(first.alias("m"), F.count(F.lit(1)).alias("n_rows"), F.min(order).alias("first_row"))
        .select(*EVENT_KEY, "m.*", "n_rows", F.col("first_row.page_id").alias("page_id"),
                F.col("first_row.row_pos").alias("row_pos"))
    )


def windows_of(events: DataFrame, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Event rows with the price history range [start, end) they need: one
    calendar month before the announcement (clipped to month end) up to the
    earlier of one month after the effective date and the day before as_of."""
    as_of_day = F.lit(str(as_of)).cast("date")
    return events.withColumn("start", F.add_months("announced", -1)).withColumn(
        "end", F.least(F.date_sub(as_of_day, 1), F.add_months("effective", 1))
    )


def event_windows(adds: DataFrame, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct addition events with their price history range."""
    return windows_of(first_addition_rows(adds), as_of).select(*EVENT_KEY, "start", "end")


def stamped_bars(windows: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars of each event inside its window, stamped with the event's first
    addition row's index, sector and type.

    One equi-join on the full event key with the date range as a residual
    condition: bars are keyed by event, not by ticker, so a ticker that is
    added over and over never forms one hot join key.
    """
    w = windows.select(*EVENT_KEY, "start", "end", *META_COLUMNS)
    joined = bars.join(w, EVENT_KEY, "inner").where((F.col("date") >= F.col("start")) & (F.col("date") < F.col("end")))
    return joined.select(*EVENT_KEY, "date", *BAR_COLUMNS, *META_COLUMNS)


def event_bars(windows: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars of each event inside its window."""
    w = windows.select(*EVENT_KEY, "start", "end")
    joined = bars.join(w, EVENT_KEY, "inner").where((F.col("date") >= F.col("start")) & (F.col("date") < F.col("end")))
    return joined.select(*EVENT_KEY, "date", *BAR_COLUMNS)


def event_metadata(ebars: DataFrame, events: DataFrame) -> DataFrame:
    """Stamp event bars with the metadata of ``first_addition_rows``."""
    meta = events.select(*EVENT_KEY, *META_COLUMNS)
    return ebars.join(meta, EVENT_KEY, "left").select(*EVENT_KEY, "date", *BAR_COLUMNS, *META_COLUMNS)


def event_features(stamped: DataFrame) -> DataFrame:
    """Rolling mean volume, daily return and rolling volatility per event.

    Frames count rows within one event and restart for each event; the
    first row's return is its open-to-close move, later rows compare the
    close with the latest earlier non-null close.
    """
    w = event_window()
    rolling = w.rowsBetween(-(ROLLING_ROWS - 1), 0)
    earlier_close = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    first_row = F.row_number().over(w) == 1
    ret = (
        F.when(first_row, F.try_divide(F.col("close") - F.col("open"), F.col("open")))
        .when(F.col("close").isNull() & earlier_close.isNotNull(), F.lit(0.0))
        .otherwise(F.try_divide(F.col("close"), earlier_close) - F.lit(1.0))
    )
    with_ret = stamped.withColumn("adv", F.avg("volume").over(rolling)).withColumn("ret", ret)
    return with_ret.withColumn("volatility", F.stddev_samp("ret").over(rolling)).select(
        *EVENT_KEY, "date", *BAR_COLUMNS, *META_COLUMNS, *FEATURE_COLUMNS
    )


def unmatched_events(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Event keys present on one side only: 'prices_only' (a valid price
    file name with no addition) or 'announcement_only'."""
    events = events.select(*EVENT_KEY)
    files = price_file_names(lines).where("valid").select(*EVENT_KEY).distinct()
    prices_only = files.join(events, EVENT_KEY, "left_anti").withColumn("side", F.lit("prices_only"))
    ann_only = events.join(files, EVENT_KEY, "left_anti").withColumn("side", F.lit("announcement_only"))
    return prices_only.unionByName(ann_only)


def price_file_rejects(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Reject log: bad file names, valid files with no announcement, and
    addition events with no valid price file."""
    names = price_file_names(lines)
    events = events.select(*EVENT_KEY)
    bad = names.where(~F.col("valid")).select(
        "file_name",
        F.lit(None).cast("string").alias("ticker"),
        F.lit(None).cast("date").alias("announced"),
        F.lit(None).cast("date").alias("effective"),
        F.lit("bad_name").alias("reason"),
    )
    valid = names.where("valid").select("file_name", *EVENT_KEY)
    orphan = valid.join(events, EVENT_KEY, "left_anti").withColumn("reason", F.lit("no_announcement"))
    missing = events.join(valid, EVENT_KEY, "left_anti").select(
        encode_price_file_name(F.col("ticker"), F.col("announced"), F.col("effective")).alias("file_name"),
        *EVENT_KEY,
        F.lit("no_prices").alias("reason"),
    )
    cols = ["file_name", *EVENT_KEY, "reason"]
    return bad.select(cols).unionByName(orphan.select(cols)).unionByName(missing.select(cols))


def notice_days_profile(events: DataFrame) -> DataFrame:
    """Notice period statistics per index and event type, one count per event."""
    ev = events.where(
        F.col("index_name").isNotNull() & F.col("event_type").isNotNull()
    ).withColumn("notice_days", (F.datediff("effective", "announced") + 1).cast("int"))
    return ev.groupBy("index_name", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("notice_days").alias("min_days"),
        F.max("notice_days").alias("max_days"),
        F.avg("notice_days").alias("mean_days"),
        F.sum(F.when(F.col("announced") == F.col("effective"), 1).otherwise(0)).cast("bigint").alias("same_day"),
    )


def index_change_calendar(announcements: DataFrame, pages: DataFrame) -> DataFrame:
    """Additions, deletions and distinct tickers per effective date and index.
    A page stored twice counts once: of the rows with one (url, row_pos),
    the one from the smallest page_id is kept."""
    urls = pages.select("page_id", "url")
    row = F.struct("effective", "index_name", "action", "ticker")
    rows = (
        announcements.join(urls, "page_id", "inner")
        .groupBy("url", "row_pos")
        .agg(F.min_by(row, "page_id").alias("r"))
        .select("r.*")
        .where(F.col("effective").isNotNull() & F.col("index_name").isNotNull() & F.col("action").isin("Addition", "Deletion"))
    )
    return rows.groupBy("effective", "index_name").agg(
        F.sum(F.when(F.col("action") == "Addition", 1).otherwise(0)).cast("bigint").alias("additions"),
        F.sum(F.when(F.col("action") == "Deletion", 1).otherwise(0)).cast("bigint").alias("deletions"),
        F.count_distinct("ticker").alias("distinct_tickers"),
    )


def attrition(additions: DataFrame, events: DataFrame, features: DataFrame, index_map: DataFrame,
              momentum: DataFrame, reversion: DataFrame) -> DataFrame:
    """Each addition row with the first reason why it is not in a study's
    panel, one column per study; null where the event is in it.

    ``events`` are the first rows of each event key.  What can stop an event
    later is read from its bars in one pass."""
    mapped = index_map.where("etf <> 'Skip'").select("index_name", F.lit(True).alias("mapped"))
    bars = features.groupBy(*EVENT_KEY).agg(
        F.first("index_name").alias("index_name"),
        F.max((F.col("date") > F.col("announced")) & (F.col("date") <= F.col("effective"))).alias("between"),
        F.max(F.col("date") >= F.col("effective")).alias("after"),
    ).join(F.broadcast(mapped), "index_name", "left").drop("index_name")
    kept = [panel.select(*EVENT_KEY).distinct().withColumn(name, F.lit(True)) for name, panel in (("in_momentum", momentum), ("in_reversion", reversion))]
    first = events.select(*EVENT_KEY, F.struct("page_id", "row_pos").alias("first_row"))
    rows = additions.select("page_id", "row_pos", *EVENT_KEY)
    for table in (first, bars, *kept):
        rows = rows.join(table, EVENT_KEY, "left")
    early = (
        F.when(F.col("ticker").isNull() | F.col("announced").isNull() | F.col("effective").isNull(), "no_key")
        .when(F.col("first_row") != F.struct("page_id", "row_pos"), "repeated")
        .when(F.col("after").isNull(), "no_prices")
    )
    return rows.select(
        "page_id", "row_pos", *EVENT_KEY,
        early.when(~F.col("between"), "no_window").when(F.col("in_momentum").isNull(), "incomplete").alias("momentum_stop"),
        early.when(F.col("mapped").isNull(), "no_benchmark").when(~F.col("after"), "no_window")
        .when(F.col("in_reversion").isNull(), "incomplete").alias("reversion_stop"),
    )


def membership_history(announcements: DataFrame) -> DataFrame:
    """Spells of index membership, from the changes of each ticker in each
    index by effective date (deletions first on one day).

    A change that repeats the one before it changes nothing.  A pair's first
    change may be a deletion: the stock was a member before the data begins."""
    named = (F.trim("ticker") != "") & (F.trim("index_name") != "") & F.col("effective").isNotNull()
    changes = announcements.where(named & F.col("action").isin("Addition", "Deletion")).select(
        "ticker", "index_name", "effective", (F.col("action") == "Addition").alias("joins")
    ).distinct()
    order = Window.partitionBy("ticker", "index_name").orderBy("effective", "joins")
    real = changes.withColumn("was", F.lag("joins").over(order)).where("was is null or was <> joins")
    spells = real.select(
        "ticker", "index_name", "joins", "was",
        F.when(F.col("joins"), F.col("effective")).alias("joined"),
        F.when(F.col("joins"), F.lead("effective").over(order)).otherwise(F.col("effective")).alias("left_on"),
    )
    return spells.where("joins or was is null").select("ticker", "index_name", "joined", "left_on")


def volume_surge_study(features: DataFrame) -> DataFrame:
    """Volume around the effective date over the event's normal volume, which
    is its mean up to the announcement, per day, index and event type.  Day 0
    is the event's first bar on or after the effective date."""
    w, whole = event_window(), Window.partitionBy(*EVENT_KEY)
    normal = (F.col("date") <= F.col("announced")) & (F.col("date") < F.col("effective"))
    early = F.col("date") < F.col("effective")
    bars = features.select(
        *EVENT_KEY, "index_name", "event_type", "volume", normal.alias("is_normal"),
        (F.row_number().over(w) - 1 - F.count(F.when(early, 1)).over(whole)).cast("int").alias("rel_day"),
        F.count(F.when(~early, 1)).over(whole).alias("n_after"),
        F.avg(F.when(normal, F.col("volume"))).over(whole).alias("usual"),
    )
    measured = bars.where("not is_normal and n_after > 0 and usual > 0 and volume is not null").dropna(subset=["index_name", "event_type"])
    ratios = measured.withColumn("ratio", F.col("volume") / F.col("usual"))
    keys = ["rel_day", "index_name", "event_type"]
    found = exact_percentiles(ratios, keys, "ratio", [0.5], ["median_ratio"], [F.count("_v").alias("n_events"), F.avg("_v").alias("mean_ratio")])
    return found.select(*keys, "n_events", "mean_ratio", "median_ratio")
