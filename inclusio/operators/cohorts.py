"""Cohort summaries of the study panels: statistics, densities and the
reversion screen."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inclusio.operators.quantiles import exact_percentiles

COHORT = ["day_n", "index_name", "event_type"]

# Percentiles reported per cohort and their column names.
PERCENTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
PERCENTILE_NAMES = ["p05", "p25", "p50", "p75", "p95"]
STAT_NAMES = ["count", "mean", "median", "std_dev", "min", "max", *PERCENTILE_NAMES]

# Kernel density grid size.
GRID_POINTS = 200


def _complete(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("day_n").isNotNull() & F.col("index_name").isNotNull() & F.col("event_type").isNotNull())


def _moments(value: str) -> list:
    v = F.col(value)
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std_dev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]


def _stat_columns() -> list:
    return [F.col("p50" if name == "median" else name).alias(name) for name in STAT_NAMES]


def _stats(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Count, mean, median, sample standard deviation, min, max and the
    5/25/50/75/95th percentiles (linear interpolation) per group."""
    stats = exact_percentiles(rows, keys, value, PERCENTILES, PERCENTILE_NAMES, extra_aggs=_moments("_v"))
    return stats.select(*keys, *_stat_columns())


def momentum_cohort_stats(panel: DataFrame) -> DataFrame:
    """Statistics of momentum mean returns per event day, index and type."""
    return _stats(_complete(panel), COHORT, "mean_ret")


def reversion_cohort_stats(panel: DataFrame) -> DataFrame:
    """Statistics of raw mean returns and, prefixed net_, of excess returns,
    for cohorts that have both.  One pass over the panel serves both."""
    measures = ("mean_ret", "excess_ret")
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    long = _complete(panel).select(*COHORT, values.alias("_m")).select(*COHORT, "_m.measure", "_m.value")
    stats = _stats(long, [*COHORT, "measure"], "value")
    raw, net = (F.first(F.when(F.col("measure") == m, F.struct(*STAT_NAMES)), ignorenulls=True) for m in measures)
    both = stats.groupBy(*COHORT).agg(raw.alias("raw"), net.alias("net")).where("raw is not null and net is not null")
    return both.select(*COHORT, "raw.*", *[F.col(f"net.{n}").alias(f"net_{n}") for n in STAT_NAMES])


def cohort_stats_approx(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``momentum_cohort_stats`` with percentiles from a bounded-memory
    sketch; each is a value of the cohort whose rank is within n / accuracy
    of the exact one."""
    rows = _complete(panel).where(F.col("mean_ret").isNotNull())
    return rows.groupBy(*COHORT).agg(
        *_moments("mean_ret"),
        F.percentile_approx("mean_ret", PERCENTILES, accuracy).alias("_p"),
    ).select(
        *COHORT, "count", "mean", F.col("_p")[2].alias("median"), "std_dev", "min", "max",
        *[F.col("_p")[i].alias(n) for i, n in enumerate(PERCENTILE_NAMES)],
    )


def cohort_density(panel: DataFrame, study: str, measures: list[str]) -> DataFrame:
    """Gaussian kernel density curve per cohort and measure.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation; the
    grid runs over 200 evenly spaced points from min - 3h to max + 3h.
    Cohorts with fewer than two values or no spread give no rows.

    Each task adds its values up over the grid and returns one row of sums per
    cohort, so values are neither copied for each grid point nor gathered.
    """
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in measures]))
    long = _complete(panel).select(*COHORT, values.alias("_m")).select(*COHORT, "_m.*").where("v is not null")
    keys = [*COHORT, "measure"]
    shape = (
        long.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("x0", F.col("lo") - 3 * F.col("h"))
        .withColumn("dx", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(GRID_POINTS - 1))
    )
    cohort = [*keys, "n", "h", "x0", "dx"]
    columns = long.join(shape.select(*cohort), keys).select(*cohort, "v")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema if f.name != "v")

    def kernel_sums(batches):
        grid, found = np.arange(GRID_POINTS), {}
        for batch in batches:
            for key, v in batch.groupby(cohort, sort=False)["v"]:
                h, x0, dx = key[-3:]
                z = ((x0 + grid * dx)[:, None] - v.to_numpy()) / h
                found[key] = found.get(key, 0) + np.exp(-z * z / 2).sum(axis=1)
        yield pd.DataFrame([(*key, sums) for key, sums in found.items()], columns=[*cohort, "sums"])

    sums = columns.mapInPandas(kernel_sums, f"{types}, sums array<double>")
    x = F.col("x0") + F.col("grid_pos") * F.col("dx")
    return (
        sums.select(*cohort, F.posexplode("sums").alias("grid_pos", "k"))
        .groupBy(*cohort, "grid_pos").agg(F.sum("k").alias("k"))
        .select(F.lit(study).alias("study"), *keys, "grid_pos", x.alias("x"), (F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))
    )


SIDE_OF_SIGN = {"negative": "long", "positive": "short"}


def day1_candidates(stats: DataFrame, day: int = 1, sign: str = "negative") -> DataFrame:
    """Cohorts at ``day`` whose mean excess return is strictly below zero
    (sign 'negative', side long) or strictly above zero ('positive', short)."""
    if sign not in SIDE_OF_SIGN:
        raise ValueError(f"sign must be 'negative' or 'positive', not {sign!r}")
    test = F.col("net_mean") < 0 if sign == "negative" else F.col("net_mean") > 0
    return stats.where((F.col("day_n") == day) & test).withColumn("side", F.lit(SIDE_OF_SIGN[sign]))


def reversion_candidates(stats: DataFrame, min_count: int = 50, day: int = 1, within: Sequence[str] = ()) -> DataFrame:
    """Cohorts after day one whose raw mean reverses the day-one excess
    move of their (index, type) pair, with at least ``min_count`` events.
    Each value of the columns ``within`` is screened by itself."""
    out = None
    pair = [*within, "index_name", "event_type"]
    for sign, raw_test in (("negative", F.col("mean") > 0), ("positive", F.col("mean") < 0)):
        screen = day1_candidates(stats, day, sign).select(*pair)
        later = stats.where((F.col("day_n") > day) & raw_test & (F.col("count") >= min_count))
        part = later.join(screen, pair, "left_semi").withColumn("side", F.lit(SIDE_OF_SIGN[sign]))
        out = part if out is None else out.unionByName(part)
    return out.select(*stats.columns, "side")


def means_before_each_year(panel: DataFrame) -> DataFrame:
    """For each year with panel rows: count, mean and mean excess of the
    cohorts over all rows dated before it.

    Rows are added up per year and cohort first; only these sums, a few per
    cohort, are added up again for every later year."""
    rows = _complete(panel).withColumn("of_year", F.year("date"))
    sums = rows.groupBy("of_year", *COHORT).agg(F.count("mean_ret").alias("n"), F.sum("mean_ret").alias("raw"), F.sum("excess_ret").alias("net"))
    years = panel.select(F.year("date").alias("year")).distinct()
    # A handful of rows on both sides; sums of a year count for all later ones.
    last = F.max("of_year").over(Window.partitionBy())
    later = sums.withColumn("last", last).where("of_year < last").withColumn("year", F.explode(F.sequence(F.col("of_year") + 1, "last")))
    return later.join(years, "year", "left_semi").groupBy("year", *COHORT).agg(
        F.sum("n").alias("count"), (F.sum("raw") / F.sum("n")).alias("mean"), (F.sum("net") / F.sum("n")).alias("net_mean")
    )
