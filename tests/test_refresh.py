"""A refreshed study equals one from scratch, and leaves untouched data alone."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from inclusio.plans.refresh import changed_cohorts, price_digests, refresh_momentum_study
from inclusio.plans.study import Study

from same_rows import assert_same_rows

AS_OF = "2025-01-15"


def stamps(path):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{path}/*/_bucket=*")}


def test_new_and_changed_pages(spark, tiny_dir, tmp_path):
    s, out = Study(spark, tiny_dir), str(tmp_path / "study")
    pages = s.release_pages
    last = s.additions.join(s.momentum_panel, ["ticker", "announced", "effective"], "left_semi").agg(F.max("page_id")).first()[0]
    # Made up: before the refresh, one page lacks the phrase that marks a review, another has not arrived.
    early = pages.where(F.col("page_id") != last).withColumn("html", F.regexp_replace("html", "(?i)quarterly rebalance", "change"))
    before = refresh_momentum_study(spark, early, s.price_lines, out, "2023-06-01", buckets=8).collect()
    assert before
    after = refresh_momentum_study(spark, pages, s.price_lines, out, AS_OF, buckets=8)
    assert_same_rows(after.collect(), s.momentum_stats.collect(), digits=9)

    untouched = stamps(out)
    assert untouched
    assert_same_rows(refresh_momentum_study(spark, pages, s.price_lines, out, AS_OF, buckets=8).collect(), after.collect())
    assert stamps(out) == untouched

    # New prices of one event: its bucket of the panel changes, the others stay.
    one = s.momentum_panel.select("ticker", "announced", "effective").orderBy("ticker", "announced").first()
    name = f"{one.ticker}_{one.announced:%Y%m%d}_{one.effective:%Y%m%d}_Price_Data.csv"
    dearer = s.price_lines.withColumn("open", F.when(F.col("file_name") == name, F.col("open") * 0.5).otherwise(F.col("open")))
    changed = refresh_momentum_study(spark, pages, dearer, out, AS_OF, buckets=8)
    assert len({p for p, t in stamps(out).items() if untouched.get(p) != t and "/panel/" in p}) == 1
    moved = changed_cohorts(s.momentum_stats, changed).where("mean_before <> mean_after").collect()
    assert moved and all(r.count_before == r.count_after for r in moved)


def test_cohorts_on_one_side_only(spark):
    schema = "day_n int, index_name string, event_type string, count long, mean double"
    before, after = (spark.createDataFrame([(1, i, "x", 2, 0.5)], schema) for i in ("A", "B"))
    assert sorted(map(tuple, changed_cohorts(before, after).collect())) == [(1, "A", "x", 2, 0.5, 0, None), (1, "B", "x", 0, None, 2, 0.5)]


def test_digests_read_the_lines_once(spark, tmp_path):
    # Made-up lines: two of one event, one of a file whose name says no event.
    name = "AAA_20220301_20220310_Price_Data.csv"
    schema = "file_name string, bar_time string, open double, high double, low double, close double, volume long, dividends double"
    rows = [(name, "a", 1.0, 2.0, 1.0, 2.0, 5, 0.0), (name, "b", None, 2.0, 1.0, 2.0, 5, 0.0), ("notes.txt", "a", 1.0, 2.0, 1.0, 2.0, 5, 0.0)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    found = price_digests(lines)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    values = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in ("open", "high", "low", "close", "volume", "dividends")]
    hashes = [r[0] for r in lines.where(F.col("file_name") == name).select(F.xxhash64("bar_time", *values)).collect()]
    assert [(r.ticker, int(r.prices)) for r in found.collect()] == [("AAA", sum(hashes))]
