"""Cohorts picked year by year equal those of a study that ends before the year."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from inclusio.operators import cohorts
from inclusio.plans import queries
from inclusio.plans.study import Study

from same_rows import assert_same_rows

SCHEMA = "date date, day_n int, index_name string, event_type string, mean_ret double, excess_ret double"
PICKED = ["day_n", "index_name", "event_type", "side", "count", "mean"]


def _panel(seed):
    rnd = random.Random(seed)
    return [(dt.date(rnd.choice([2019, 2020, 2022, 2023]), rnd.randint(1, 12), 1), rnd.randint(1, 4), rnd.choice(["A", "B", None]),
             rnd.choice("xy"), rnd.gauss(0, 1), rnd.gauss(0, 1)) for _ in range(800)]


def test_each_year_sees_only_earlier_rows(spark):
    panel = spark.createDataFrame(_panel(1), SCHEMA).persist()
    stats = cohorts.means_before_each_year(panel)
    picked = cohorts.reversion_candidates(stats, 5, within=["year"]).persist()
    for year in (2019, 2020, 2022, 2023):
        alone = cohorts.reversion_candidates(cohorts.reversion_cohort_stats(panel.where(F.year("date") < year)), 5)
        assert_same_rows(picked.where(F.col("year") == year).select(*PICKED).collect(), alone.select(*PICKED).collect())
    assert picked.select("year").distinct().count() == 3
    later = panel.withColumn("excess_ret", F.when(F.year("date") == 2023, -F.col("excess_ret")).otherwise(F.col("excess_ret")))
    assert_same_rows(cohorts.means_before_each_year(later).collect(), stats.collect())


def test_candidates_are_traded_in_their_year(spark, small_dir):
    got = queries.walk_forward_selection(spark, small_dir, min_count=60).collect()
    assert got
    panel = Study(spark, small_dir).reversion_panel
    n = {(r.year, r.day_n, r.index_name, r.event_type): r["count"] for r in panel.groupBy(F.year("date").alias("year"), *cohorts.COHORT).count().collect()}
    assert all(r.n_trades == n[r.year, r.day_n, r.index_name, r.event_type] and r.train_count >= 60 for r in got)
