"""Jobs whose result a DuckDB statement over the stored tables can state
are compared with that statement on the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from inclusio.operators import rates
from inclusio.plans import queries as q
from inclusio.sources import pages, prices

from same_rows import assert_same_rows

TABLES = ["release_pages", "price_files", "etf_price_files", "overnight_rates", "index_benchmarks", "portfolio_configs"]

CASES = {
    "event_price_ingest": (q.event_price_ingest, prices.MERGED_EVENT_BARS_SQL),
    "price_file_names": (q.price_file_names, prices.PRICE_FILE_NAMES_SQL),
    "required_columns_check": (q.required_columns_check, prices.FILES_MISSING_COLUMNS_SQL),
    "utc_bar_dates": (q.utc_bar_dates, prices.BAR_TIME_DATES_SQL),
    "benchmark_bars": (q.benchmark_bars, prices.FUND_BARS_SQL),
    "benchmark_slice": (q.benchmark_slice, prices.MAPPED_FUND_BARS_SQL),
    "rate_series": (q.rate_series, rates.RATE_OBSERVATIONS_SQL),
    "ticker_coverage": (q.ticker_coverage, prices.TICKER_COVERAGE_SQL),
    "duplicate_page_report": (q.duplicate_page_report, pages.DUPLICATE_PAGES_SQL),
}


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(name, spark, small_dir, duck):
    job, sql = CASES[name]
    df = job(spark, small_dir)
    got = [tuple(r) for r in df.collect()]
    res = duck.execute(sql)
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    want = [tuple(r) for r in res.fetchall()]
    assert len(got) > 0
    assert_same_rows(got, want)
