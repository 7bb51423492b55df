"""The streaming jobs end where the batch jobs do, whatever the arrival
order, and a restart from the checkpoint neither loses nor repeats input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from inclusio.operators import announcements as ann
from inclusio.operators import events
from inclusio.sources import prices, tables
from inclusio.streaming import ingest

from same_rows import assert_same_rows


def _land(df, path, parts):
    for p in parts:
        p(df).write.mode("append").parquet(path)


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_announcement_stream_and_upsert_resume(spark, tiny_dir, tmp_path):
    pages = tables.release_pages(spark, tiny_dir)
    cut = pages.agg(F.percentile_approx(F.unix_seconds("fetched_at"), 0.5)).first()[0]

    def early(d):
        return d.where(F.unix_seconds("fetched_at") <= cut)

    def late(d):
        return d.where(F.unix_seconds("fetched_at") > cut)

    landing, work = str(tmp_path / "landing"), str(tmp_path)
    _land(pages, landing, [early])
    _drain(ingest.start_announcement_stream(spark, landing, f"{work}/ann", f"{work}/ann_ck"))
    _drain(ingest.start_event_upsert(spark, landing, f"{work}/ev", f"{work}/ev_ck", buckets=4))
    _land(pages, landing, [late])
    for _ in range(2):  # the second run finds nothing new and changes nothing
        _drain(ingest.start_announcement_stream(spark, landing, f"{work}/ann", f"{work}/ann_ck"))
        _drain(ingest.start_event_upsert(spark, landing, f"{work}/ev", f"{work}/ev_ck", buckets=4))
    got = ingest.read_announcement_table(spark, f"{work}/ann").collect()
    want = ann.announcements_from_pages(pages).select(*ann.ANNOUNCEMENT_COLUMNS).collect()
    assert_same_rows(got, want)
    events_now = ingest.event_table(spark, f"{work}/ev", 4).rows()
    batch = events.first_addition_rows(ann.additions(ann.announcements_from_pages(pages)))
    cols = ["ticker", "announced", "effective", "index_name", "sector", "event_type", "page_id", "n_rows"]
    assert_same_rows(events_now.select(cols).collect(), batch.select(cols).collect())


def test_price_stream_any_order_with_repeats(spark, tiny_dir, tmp_path):
    lines = tables.price_files(spark, tiny_dir)
    landing = str(tmp_path / "landing")

    def line_range(lo, hi):
        return lambda d: d.where((F.col("line_no") > lo) & (F.col("line_no") <= hi))

    # every file's lines spread over several batches, later lines first;
    # the first delivery arrives again at the end
    slices = [line_range(40, 10**9), line_range(0, 20), line_range(20, 40)]
    _land(lines, landing, slices + [slices[0]])
    q = ingest.start_price_stream(spark, landing, f"{tmp_path}/bars", f"{tmp_path}/ck", files_per_batch=1, buckets=4)
    _drain(q)
    got = ingest.bar_table(spark, f"{tmp_path}/bars", 4).rows().collect()
    want = prices.event_price_ingest(lines).collect()
    assert len(want) > 100
    assert_same_rows(got, want)
    assert os.path.isdir(f"{tmp_path}/ck/offsets")


def test_a_batch_rewrites_only_its_buckets_and_a_replay_changes_nothing(spark, tiny_dir, tmp_path):
    lines = tables.price_files(spark, tiny_dir)
    names = sorted(r.file_name for r in prices.price_file_names(lines).where("valid").collect())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "bars")

    def arrive(checkpoint, *files):
        lines.where(F.col("file_name").isin(*files)).coalesce(1).write.mode("append").parquet(landing)
        _drain(ingest.start_price_stream(spark, landing, out, f"{tmp_path}/{checkpoint}", buckets=16))
        found = ingest.bar_table(spark, out, 16).rows().collect()
        return {p.name: p.stat().st_mtime for p in (tmp_path / "bars" / "bars").glob("_bucket=*")}, found

    before, _ = arrive("ck", *names[:12])
    after, rows = arrive("ck", names[12])
    assert len(before) > 3 and sum(before.get(b) != t for b, t in after.items()) == 1
    # A new checkpoint folder makes the stream read everything again.
    _, again = arrive("new", names[0])
    assert_same_rows(again, rows)
