"""How far results could be chance: cohort tests and redrawn ledgers."""

from __future__ import annotations

from math import exp, lgamma, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inclusio.operators.cohorts import COHORT
from inclusio.operators.portfolio import TRADING_DAYS

REDRAWS = 20_000

#: Redrawn days that are held at once.
HELD_DAYS = 2_000_000


def t_tail(t: float, freedom: int) -> float:
    """Chance that a value of Student's t distribution lies at least as far
    from 0 as ``t``: the regularised incomplete beta function at
    freedom / (freedom + t^2), by its continued fraction."""
    x = freedom / (freedom + t * t)
    a, b = freedom / 2, 0.5
    swap = x > (a + 1) / (a + b + 2)  # the fraction converges fast below
    if swap:
        a, b, x = b, a, t * t / (freedom + t * t)
    if x <= 0:
        return 1.0 if swap else 0.0
    front = exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * log(x) + b * log(1 - x)) / a
    # From the last term to the first.
    value = 1.0
    for m in range(200, 0, -1):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        value = 1 + odd / (1 + even / value)
    return 1 - front / value if swap else front / value


def cohort_significance(panel: DataFrame, study: str, value: str) -> DataFrame:
    """Whether each cohort's mean of ``value`` differs from 0, with values of
    one date averaged first, as they move together.  ``p_adjusted`` allows for
    the number of cohorts (Benjamini-Hochberg)."""

    @F.pandas_udf("double")
    def tail(t: pd.Series, dates: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(x) else t_tail(x, int(n) - 1) for x, n in zip(t, dates)], dtype="float64")

    per_date = panel.dropna(subset=COHORT).groupBy(*COHORT, "date").agg(F.count("*").alias("n"), F.avg(value).alias("v"))
    spread = F.nullif(F.stddev_samp("v"), F.lit(0.0))
    tests = per_date.groupBy(*COHORT).agg(
        F.sum("n").alias("n_events"), F.count("*").alias("n_dates"), F.avg("v").alias("mean"), (F.avg("v") * F.sqrt(F.count("*")) / spread).alias("t_stat")
    ).withColumn("p_value", tail("t_stat", "n_dates"))
    # One row per cohort from here on.
    everything = Window.partitionBy(F.col("p_value").isNull())
    rank = F.row_number().over(everything.orderBy("p_value"))
    scaled = tests.withColumn("scaled", F.col("p_value") * F.count("*").over(everything) / rank)
    adjusted = F.least(F.lit(1.0), F.min("scaled").over(everything.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, 0)))
    return scaled.select(
        F.lit(study).alias("study"), *COHORT, "n_events", "n_dates", "mean", "t_stat", "p_value",
        F.when(F.col("p_value").isNotNull(), adjusted).alias("p_adjusted"),
    )


CONFIDENCE = (
    "config_id string, n_days long, net_pnl double, net_pnl_low double, net_pnl_high double, sharpe_low double, sharpe_high double, loss_chance double"
)


def portfolio_confidence(ledgers: DataFrame, seed: int = 0, redraws: int = REDRAWS) -> DataFrame:
    """Ranges that hold 95% of each portfolio's total profit and Sharpe ratio
    when its ledger days are drawn anew with replacement, and the share of
    totals below 0.  A ledger has at most one row per trading day, so one task
    takes a portfolio's whole ledger.  Its days are put in order first, so equal
    seeds give equal rows."""

    def redraw(ledger: pd.DataFrame) -> pd.DataFrame:
        config_id, days = ledger["config_id"].iloc[0], np.sort(ledger["net_pnl"].to_numpy())
        rng, n = np.random.default_rng([seed, crc32(config_id.encode())]), len(days)
        totals, ratios = [], []
        for done in range(0, redraws, step := max(1, HELD_DAYS // n)):
            drawn = days[rng.integers(0, n, (min(step, redraws - done), n))]
            totals.append(drawn.sum(axis=1))
            varied = drawn[drawn.min(axis=1) < drawn.max(axis=1)]
            ratios.append(varied.mean(axis=1) / varied.std(axis=1, ddof=1) * TRADING_DAYS**0.5 if len(varied) else [])
        totals, ratios = np.concatenate(totals), np.concatenate(ratios)
        sharpe = np.percentile(ratios, [2.5, 97.5]) if len(ratios) else [None, None]
        return pd.DataFrame([(config_id, n, days.sum(), *np.percentile(totals, [2.5, 97.5]), *sharpe, (totals < 0).mean())], columns=[c.split()[0] for c in CONFIDENCE.split(", ")])

    return ledgers.select("config_id", "net_pnl").groupBy("config_id").applyInPandas(redraw, CONFIDENCE)
