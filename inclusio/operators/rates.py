"""Overnight financing rates: cleaning and as-of lookups.

The rate series has at most one row per calendar day.  It is spread out to
one row for every day on which a rate is in force, so looking up a date is a
plain join with a calendar-sized table, and the dates are never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TRAILING = 6

#: A century: rates have no limit of staleness.
LAST_RATE_DAYS = 36_525


def rate_series(raw: DataFrame) -> DataFrame:
    """Typed, date-ordered rate observations; unparsable rows (such as '.')
    are dropped, a repeated date keeps its smallest rate, and obs_n numbers
    the kept dates 1, 2, ... in date order."""
    typed = raw.select(
        F.when(F.col("obs_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("obs_date", "yyyy-MM-dd")).alias("date"),
        F.expr("try_cast(trim(sofr) AS DOUBLE)").alias("rate"),
    ).where(F.col("date").isNotNull() & F.col("rate").isNotNull() & ~F.isnan("rate"))
    per_day = typed.groupBy("date").agg(F.min("rate").alias("rate"))
    return per_day.withColumn("obs_n", F.row_number().over(Window.orderBy("date")).cast("int"))


def trailing_rate_sums(series: DataFrame, k: int = DEFAULT_TRAILING) -> DataFrame:
    """Per observation, the sum of the last k observations up to it; with
    only m < k of them the earliest counts k - m extra times."""
    frame = Window.orderBy("obs_n").rowsBetween(-(k - 1), 0)
    m = F.count("rate").over(frame)
    return series.select(
        "date",
        F.least(m, F.lit(k)).cast("int").alias("n_obs"),
        (F.sum("rate").over(frame) + (F.lit(k) - m) * F.first("rate").over(frame)).alias("rate_sum"),
    )


def rate_days(series: DataFrame, k: int = DEFAULT_TRAILING) -> DataFrame:
    """One row for each day from the first observation on: the date and rate
    in force (``rate_date``, ``rate``) and the trailing sum of the last ``k``
    observations (``n_obs``, ``rate_sum``).  The last observation holds for
    ``LAST_RATE_DAYS``."""
    last_day = F.coalesce(F.date_sub(F.lead("date").over(Window.orderBy("date")), 1), F.date_add("date", LAST_RATE_DAYS))
    held = series.join(trailing_rate_sums(series, k), "date").withColumn("last_day", last_day)
    days = F.explode(F.sequence("date", "last_day")).alias("date")
    return held.select(days, F.col("date").alias("rate_date"), "rate", "n_obs", "rate_sum")


def asof_rate(dates: DataFrame, series: DataFrame) -> DataFrame:
    """The rate in force on each date: the latest observation on or before it."""
    return dates.select("date").distinct().join(F.broadcast(rate_days(series)), "date", "left").select("date", "rate_date", "rate")


def trailing_rate_sum(dates: DataFrame, series: DataFrame, k: int = DEFAULT_TRAILING) -> DataFrame:
    """Per date, the trailing sum of the last k rate observations on or before it."""
    found = dates.select("date").distinct().join(F.broadcast(rate_days(series, k)), "date", "left")
    return found.select("date", F.coalesce("n_obs", F.lit(0)).alias("n_obs"), "rate_sum")


# DuckDB statement of the cleaned rate series over the stored rates table.
RATE_OBSERVATIONS_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS date,
         TRY_CAST(trim(sofr) AS DOUBLE) AS rate
  FROM overnight_rates)
SELECT date, min(rate) AS rate, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS obs_n
FROM t WHERE date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
GROUP BY date
"""
