"""Event-time study panels.

Momentum measures the move between announcement and effective date;
reversion measures the stock against its index's benchmark fund from the
effective date on.  All windows partition by the event key, which the bar
table is already partitioned by, so no step here adds a shuffle of bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inclusio.operators.events import BAR_COLUMNS, FEATURE_COLUMNS, META_COLUMNS, event_window
from inclusio.sources.prices import EVENT_KEY

FEATURE_TABLE = [*EVENT_KEY, "date", *BAR_COLUMNS, *META_COLUMNS, *FEATURE_COLUMNS]
MOMENTUM_STUDY = ["day_n", "day_ret", "mean_ret"]
BENCH_COLUMNS = ["etf", "bench_open", "bench_close", "bench_volume"]
REVERSION_STUDY = [
    "prev_close", "prev_close_6", "day_n", "day_ret", "mean_ret", "bench_day_ret", "bench_mean_ret", "excess_ret",
]


def _momentum_columns(df: DataFrame, in_window) -> DataFrame:
    """day_n, day_ret, mean_ret inside the window (null outside)."""
    wp = event_window("_in")
    earlier = wp.rowsBetween(Window.unboundedPreceding, -1)
    day_n = F.row_number().over(wp)
    prev_close = F.last("close", ignorenulls=True).over(earlier)
    day1_open = F.first("open").over(wp.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    flagged = df.withColumn("_in", in_window)
    out = (
        flagged.withColumn("day_n", F.when(F.col("_in"), day_n).cast("int"))
        .withColumn(
            "day_ret",
            F.when(F.col("_in"), F.when(F.col("day_n") == 1, F.lit(0.0)).otherwise(
                F.try_divide(F.col("close"), prev_close) - F.lit(1.0))),
        )
        .withColumn(
            "mean_ret",
            F.when(F.col("_in"), F.try_divide(F.try_divide(F.col("close"), day1_open) - F.lit(1.0), F.col("day_n"))),
        )
    )
    return out.drop("_in")


def momentum_window():
    return (F.col("date") > F.col("announced")) & (F.col("date") <= F.col("effective"))


def momentum_panel(features: DataFrame) -> DataFrame:
    """Rows with announced < date <= effective, numbered in event time.

    day_ret is the close-to-close move inside the window (0 on day 1) and
    mean_ret is the move from day 1's open divided by the day number.
    """
    inside = features.select(*FEATURE_TABLE).where(momentum_window())
    panel = _momentum_columns(inside, F.lit(True))
    return panel.dropna(subset=MOMENTUM_STUDY).select(*FEATURE_TABLE, *MOMENTUM_STUDY)


def annotated_panel(features: DataFrame) -> DataFrame:
    """Every event bar with the momentum columns, null outside the window.
    Study columns already present are replaced, so reruns are idempotent."""
    base = features.select(*FEATURE_TABLE)
    return _momentum_columns(base, F.coalesce(momentum_window(), F.lit(False))).select(*FEATURE_TABLE, *MOMENTUM_STUDY)


def benchmark_aligned_bars(features: DataFrame, index_map: DataFrame, bench: DataFrame) -> DataFrame:
    """Event bars paired with their index's benchmark fund bar on the same date.

    The index map is a small configuration table and the fund bars hold at
    most one row per fund and trading day, so both are broadcast; the
    event bars keep their partitioning.
    """
    funds = index_map.where(F.col("etf") != "Skip").select("index_name", "etf")
    fund_bars = bench.select("etf", "date", "bench_open", "bench_close", "bench_volume")
    mapped = features.select(*FEATURE_TABLE).join(F.broadcast(funds), "index_name", "inner")
    return mapped.join(F.broadcast(fund_bars), ["etf", "date"], "left").select(*FEATURE_TABLE, *BENCH_COLUMNS)


def reversion_panel(aligned: DataFrame) -> DataFrame:
    """Stock and benchmark returns in event time from the effective date on.

    prev_close and prev_close_6 look back over all of the event's bars.
    Inside the window day 1 is the open-to-close move and later days the
    close-to-close move; mean returns are running means of the non-null
    daily returns, and excess_ret is the stock's mean minus the fund's.
    """
    w = event_window()
    wp = event_window("_in")
    running = wp.rowsBetween(Window.unboundedPreceding, 0)

    def day_return(open_col: str, close_col: str):
        return F.when(
            F.col("day_n") == 1, F.try_divide(F.col(close_col) - F.col(open_col), F.col(open_col))
        ).otherwise(F.try_divide(F.col(close_col), F.lag(close_col).over(wp)) - F.lit(1.0))

    df = (
        aligned.select(*FEATURE_TABLE, *BENCH_COLUMNS)
        .withColumn("prev_close", F.lag("close", 1).over(w))
        .withColumn("prev_close_6", F.lag("close", 6).over(w))
        .withColumn("_in", F.col("date") >= F.col("effective"))
        .where(F.col("_in"))
        .withColumn("day_n", F.row_number().over(wp).cast("int"))
        .withColumn("day_ret", day_return("open", "close"))
        .withColumn("bench_day_ret", day_return("bench_open", "bench_close"))
        .withColumn("mean_ret", F.avg("day_ret").over(running))
        .withColumn("bench_mean_ret", F.avg("bench_day_ret").over(running))
        .withColumn("excess_ret", F.col("mean_ret") - F.col("bench_mean_ret"))
        .drop("_in")
    )
    return df.dropna(subset=["mean_ret", "bench_mean_ret", "excess_ret"]).select(
        *FEATURE_TABLE, *BENCH_COLUMNS, *REVERSION_STUDY
    )


def benchmark_coverage_gaps(features: DataFrame, index_map: DataFrame, bench: DataFrame) -> DataFrame:
    """Trading dates that event bars have but their mapped fund lacks,
    within the fund's own first and last bar dates."""
    funds = index_map.where(F.col("etf") != "Skip").select("index_name", "etf")
    per_day = (
        features.join(F.broadcast(funds), "index_name", "inner")
        .groupBy("etf", "date")
        .agg(F.count(F.lit(1)).alias("n_event_rows"))
    )
    span = bench.groupBy("etf").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    have = bench.select("etf", "date")
    return (
        per_day.join(F.broadcast(span), "etf", "inner")
        .where((F.col("date") >= F.col("first")) & (F.col("date") <= F.col("last")))
        .join(F.broadcast(have), ["etf", "date"], "left_anti")
        .select("etf", "date", "n_event_rows")
    )


def announcement_runup(features: DataFrame, index_map: DataFrame, bench: DataFrame) -> DataFrame:
    """Per addition event, the move from the announcement to the effective
    date: the stock's close on the last bar on or before the announcement
    date (base) against its close on the last bar on or before the
    effective date (end), the same for the index's benchmark fund on those
    two dates, and the excess of the stock over the fund.

    Bars with a null close are passed over; events whose base and end bar
    coincide (announced and effective with no bar between) give no row.
    The fund return is null for indices without a fund or when the fund
    lacks either date.  The event
    table is already partitioned by event key, so the per-event
    aggregation adds no shuffle of bars; the index map and the fund bars
    (funds times trading days) are broadcast.
    """
    funds = index_map.where(F.col("etf") != "Skip").select("index_name", "etf")
    fund_close = bench.select("etf", F.col("date").alias("_bdate"), F.col("bench_close").alias("_bclose"))
    has_close = F.col("close").isNotNull()
    base_pick = F.when(has_close & (F.col("date") <= F.col("announced")), F.col("date"))
    end_pick = F.when(has_close & (F.col("date") <= F.col("effective")), F.col("date"))
    inside = (F.col("date") > F.col("announced")) & (F.col("date") <= F.col("effective"))
    per_event = (
        features.select(*EVENT_KEY, "date", "close", "index_name", "event_type")
        .groupBy(*EVENT_KEY)
        .agg(
            F.first("index_name").alias("index_name"),
            F.first("event_type").alias("event_type"),
            F.max(base_pick).alias("base_date"),
            F.max_by("close", base_pick).alias("_base"),
            F.max(end_pick).alias("end_date"),
            F.max_by("close", end_pick).alias("_end"),
            F.count(F.when(inside, F.lit(1))).alias("n_days"),
        )
        .where(F.col("base_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") > F.col("base_date")))
    )
    with_fund = per_event.join(F.broadcast(funds), "index_name", "left")
    fb = F.broadcast(fund_close)
    with_base = with_fund.join(
        fb.select("etf", F.col("_bdate").alias("base_date"), F.col("_bclose").alias("_fbase")), ["etf", "base_date"], "left"
    )
    both = with_base.join(
        fb.select("etf", F.col("_bdate").alias("end_date"), F.col("_bclose").alias("_fend")), ["etf", "end_date"], "left"
    )
    stock = F.try_divide(F.col("_end"), F.col("_base")) - F.lit(1.0)
    fund = F.try_divide(F.col("_fend"), F.col("_fbase")) - F.lit(1.0)
    return both.select(
        *EVENT_KEY, "index_name", "event_type", "base_date", "end_date", F.col("n_days").cast("bigint"),
        stock.alias("stock_return"), "etf", fund.alias("bench_return"), (stock - fund).alias("excess_return"),
    )


#: Bars up to the announcement that an event's link to its fund is fitted to.
MIN_FITTED = 10


def abnormal_returns(aligned: DataFrame) -> DataFrame:
    """Per event and bar after the announcement: the stock's return beyond
    what its link to the benchmark fund explains, and the sum so far.

    The link is a straight line (least squares) through the daily returns of
    stock and fund up to the announcement.  Events with fewer than
    ``MIN_FITTED`` such returns, or with a constant fund return, are left out.
    ``rel_day`` numbers the event's bars; 1 is the first after ``announced``.
    Bars without both returns are numbered, but give no row.
    """
    w, whole = event_window(), Window.partitionBy(*EVENT_KEY)
    stock, fund = (F.try_divide(F.col(c), F.lag(c).over(w)) - 1 for c in ("close", "bench_close"))
    before = F.col("date") <= F.col("announced")
    rel_day = F.row_number().over(w) - F.count(F.when(before, 1)).over(whole)
    bars = aligned.select(*EVENT_KEY, "date", "index_name", "event_type", rel_day.cast("int").alias("rel_day"), stock.alias("r"), fund.alias("b"))
    both = bars.where("r is not null and b is not null")
    r, b = (F.when(F.col("rel_day") <= 0, F.col(c)) for c in ("r", "b"))
    fitted = both.select(
        "*", F.count(b).over(whole).alias("n"), F.min(b).over(whole).alias("least"), F.max(b).over(whole).alias("most"),
        F.regr_slope(r, b).over(whole).alias("slope"), F.regr_intercept(r, b).over(whole).alias("intercept"),
    )
    after = fitted.where((F.col("n") >= MIN_FITTED) & (F.col("least") < F.col("most")) & (F.col("rel_day") > 0))
    abnormal = F.col("r") - (F.col("intercept") + F.col("slope") * F.col("b"))
    return after.select(*EVENT_KEY, "date", "index_name", "event_type", "rel_day", abnormal.alias("abnormal")).withColumn(
        "car", F.sum("abnormal").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def abnormal_return_study(aligned: DataFrame) -> DataFrame:
    """Mean abnormal return, its mean sum since the announcement and that
    sum's t statistic, per day after the announcement, index and event type."""
    spread = F.nullif(F.stddev_samp("car"), F.lit(0.0))
    return abnormal_returns(aligned).dropna(subset=["index_name", "event_type"]).groupBy("rel_day", "index_name", "event_type").agg(
        F.count("*").alias("n_events"), F.avg("abnormal").alias("mean_abnormal"), F.avg("car").alias("mean_car"),
        (F.avg("car") * F.sqrt(F.count("*")) / spread).alias("t_stat"),
    )


def day1_closes(features: DataFrame) -> DataFrame:
    """Each event's close on its first bar on or after the effective date."""
    return features.where("date >= effective").groupBy(*EVENT_KEY).agg(F.min_by("close", "date").alias("day1_close"))
