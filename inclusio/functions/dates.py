"""Date and file-name expressions shared by the ingestion jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month words accepted in announcement dates: full names, three-letter
# abbreviations with or without a trailing period, and "Sept".
MONTH_WORDS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8,
    "sep": 9, "sept": 9, "oct": 10, "nov": 11, "dec": 12,
}

# Suffix of every per-event and per-fund price file.
PRICE_FILE_SUFFIX = "_Price_Data.csv"

_WORD_DATE = r"^([A-Za-z]+)(\.?) (\d{1,2}), (\d{4})$"
_SLASH_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def _month_map() -> Column:
    pairs = []
    for word, month in MONTH_WORDS.items():
        pairs += [F.lit(word), F.lit(month)]
        if word not in ("january", "february", "march", "april", "june", "july",
                        "august", "september", "october", "november", "december"):
            pairs += [F.lit(word + "."), F.lit(month)]
    return F.create_map(*pairs)


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "y-M-d")


def parse_event_date(text: Column) -> Column:
    """Parse 'March 4, 2022', 'Mar. 4, 2022', 'Sept. 4, 2022', '3/4/2022'
    or '2022-03-04' into a date; anything else (TBD, month 13) is null.
    Month words match in any case."""
    t = F.trim(text)
    word = F.lower(F.regexp_extract(t, _WORD_DATE, 1))
    dot = F.regexp_extract(t, _WORD_DATE, 2)
    month_of_word = F.try_element_at(_month_map(), F.concat(word, dot))
    by_word = _ymd(F.regexp_extract(t, _WORD_DATE, 4), month_of_word.cast("string"),
                   F.regexp_extract(t, _WORD_DATE, 3))
    by_slash = _ymd(F.regexp_extract(t, _SLASH_DATE, 3), F.regexp_extract(t, _SLASH_DATE, 1),
                    F.regexp_extract(t, _SLASH_DATE, 2))
    by_iso = _ymd(F.regexp_extract(t, _ISO_DATE, 1), F.regexp_extract(t, _ISO_DATE, 2),
                  F.regexp_extract(t, _ISO_DATE, 3))
    return (
        F.when(t.rlike(_WORD_DATE) & month_of_word.isNotNull(), by_word)
        .when(t.rlike(_SLASH_DATE), by_slash)
        .when(t.rlike(_ISO_DATE), by_iso)
    )


def compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd text; anything else is null."""
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))


def decode_price_file_name(name: Column) -> Column:
    """Struct (ticker, announced, effective, reason) for a price file name
    ``TICKER_yyyymmdd_yyyymmdd_Price_Data.csv``.  reason is null for a valid
    name, else 'suffix', 'parts' or 'date'; the key fields are then null."""
    has_suffix = name.endswith(PRICE_FILE_SUFFIX)
    stem = F.left(name, F.length(name) - F.lit(len(PRICE_FILE_SUFFIX)))
    parts = F.split(stem, "_")
    three = F.size(parts) == 3
    announced = compact_date(F.try_element_at(parts, F.lit(2)))
    effective = compact_date(F.try_element_at(parts, F.lit(3)))
    reason = (
        F.when(~has_suffix, F.lit("suffix"))
        .when(~three, F.lit("parts"))
        .when(announced.isNull() | effective.isNull(), F.lit("date"))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, F.try_element_at(parts, F.lit(1))).alias("ticker"),
        F.when(ok, announced).alias("announced"),
        F.when(ok, effective).alias("effective"),
        reason.alias("reason"),
    )


def event_key_columns(name: Column) -> tuple[Column, list[Column]]:
    """Whether a price file name has its three parts, and its ticker,
    announced and effective columns; a date is null if its text is no valid
    yyyyMMdd date.  The same rule as ``decode_price_file_name`` without the
    reason.  The parts are cut at fixed places from the end: Spark may repeat
    these expressions, and splitting the name each time is slow."""
    date_end = len(PRICE_FILE_SUFFIX)
    effective, announced = -(date_end + 8), -(date_end + 17)
    ticker = F.left(name, F.length(name) + F.lit(announced - 1))
    before = [F.substring(name, start - 1, 1) == "_" for start in (announced, effective)]
    three = name.endswith(PRICE_FILE_SUFFIX) & before[0] & before[1] & ~F.contains(ticker, F.lit("_"))
    dates = [F.try_to_date(F.substring(name, start, 8), "yyyyMMdd") for start in (announced, effective)]
    return three, [ticker.alias("ticker"), dates[0].alias("announced"), dates[1].alias("effective")]


def event_key_of_file(name: Column) -> Column:
    """Struct (ticker, announced, effective) of a usable price file name,
    with nulls when the name is unusable."""
    three, key = event_key_columns(name)
    return F.struct(*[F.when(three, c).alias(n) for c, n in zip(key, ("ticker", "announced", "effective"))])


def encode_price_file_name(ticker: Column, announced: Column, effective: Column, suffix: bool = True) -> Column:
    """``TICKER_yyyyMMdd_yyyyMMdd`` (plus the price-file suffix)."""
    stem = F.concat_ws("_", ticker, F.date_format(announced, "yyyyMMdd"), F.date_format(effective, "yyyyMMdd"))
    return F.concat(stem, F.lit(PRICE_FILE_SUFFIX)) if suffix else stem


_BAR_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def bar_instant(bar_time: Column) -> Column:
    """Timestamp of a 'yyyy-MM-dd HH:mm:ss+hh:mm' text; null if malformed."""
    return F.when(bar_time.rlike(_BAR_TIME), F.try_to_timestamp(bar_time, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def local_bar_date(bar_time: Column) -> Column:
    """The date as written in a bar time text (null if the text is malformed)."""
    return F.when(bar_instant(bar_time).isNotNull(), F.try_to_date(F.substring(bar_time, 1, 10), "yyyy-MM-dd"))


def utc_bar_date(bar_time: Column) -> Column:
    """UTC calendar date of a bar time text with offset."""
    return utc_date(bar_instant(bar_time))
