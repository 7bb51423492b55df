"""Audit reports: event keys on one side only, the reject log and the
notice-period profile, on hand-built events and price lines."""

from __future__ import annotations

import datetime as dt

from inclusio.operators import events

D = dt.date
EVENTS = "ticker string, announced date, effective date, index_name string, event_type string"
LINES = "file_name string, line_no int, bar_time string, open double, high double, low double, close double, volume bigint, dividends double, stock_splits double"


def _inputs(spark):
    ev = spark.createDataFrame([
        ("AAA", D(2022, 3, 1), D(2022, 3, 8), "S&P 500", "Index Review"),
        ("BBB", D(2022, 3, 1), D(2022, 3, 1), "S&P 500", "Index Review"),
        ("CCC", D(2022, 5, 2), D(2022, 5, 20), "S&P 500", "Corporate Action"),
        ("DDD", D(2022, 6, 1), D(2022, 6, 3), None, "Corporate Action"),
    ], EVENTS)
    bar = "2022-03-02 00:00:00-05:00"
    lines = spark.createDataFrame([
        ("AAA_20220301_20220308_Price_Data.csv", 1, bar, 1.0, 1.0, 1.0, 1.0, 10, 0.0, 0.0),
        ("AAA_20220301_20220308_Price_Data.csv", 1, bar, 1.0, 1.0, 1.0, 1.0, 10, 0.0, 0.0),
        ("aaa_20220301_20220308_Price_Data.csv", 1, bar, 1.0, 1.0, 1.0, 1.0, 10, 0.0, 0.0),  # case differs
        ("EEE_20221301_20220308_Price_Data.csv", 1, bar, 1.0, 1.0, 1.0, 1.0, 10, 0.0, 0.0),  # month 13
        ("LGX_Price_Data.csv", 1, bar, 1.0, 1.0, 1.0, 1.0, 10, 0.0, 0.0),
    ], LINES)
    return ev, lines


def test_unmatched_events(spark):
    ev, lines = _inputs(spark)
    got = sorted((r.ticker, r.side) for r in events.unmatched_events(ev, lines).collect())
    assert got == [("BBB", "announcement_only"), ("CCC", "announcement_only"), ("DDD", "announcement_only"),
                   ("aaa", "prices_only")]


def test_price_file_rejects(spark):
    ev, lines = _inputs(spark)
    got = sorted((r.reason, r.file_name) for r in events.price_file_rejects(lines, ev).collect())
    assert got == [
        ("bad_name", "EEE_20221301_20220308_Price_Data.csv"),
        ("bad_name", "LGX_Price_Data.csv"),
        ("no_announcement", "aaa_20220301_20220308_Price_Data.csv"),
        ("no_prices", "BBB_20220301_20220301_Price_Data.csv"),
        ("no_prices", "CCC_20220502_20220520_Price_Data.csv"),
        ("no_prices", "DDD_20220601_20220603_Price_Data.csv"),
    ]


def test_notice_days_profile(spark):
    ev, _ = _inputs(spark)
    got = {(r.index_name, r.event_type): r for r in events.notice_days_profile(ev).collect()}
    assert set(got) == {("S&P 500", "Index Review"), ("S&P 500", "Corporate Action")}
    review = got[("S&P 500", "Index Review")]
    assert (review.n_events, review.min_days, review.max_days, review.mean_days, review.same_day) == (2, 1, 8, 4.5, 1)
    assert got[("S&P 500", "Corporate Action")].min_days == 19


def test_benchmark_coverage_gaps(spark):
    from inclusio.operators import panels

    feats = spark.createDataFrame([
        ("AAA", D(2022, 3, 1), D(2022, 3, 8), d, "S&P 500") for d in
        (D(2022, 3, 1), D(2022, 3, 2), D(2022, 3, 3), D(2022, 3, 4), D(2022, 3, 7))
    ] + [
        ("BBB", D(2022, 3, 1), D(2022, 3, 8), D(2022, 3, 3), "S&P 500"),
        ("CCC", D(2022, 3, 1), D(2022, 3, 8), D(2022, 3, 3), "DJIA"),
    ], "ticker string, announced date, effective date, date date, index_name string")
    index_map = spark.createDataFrame([("S&P 500", "FUND"), ("DJIA", "Skip")], "index_name string, etf string")
    bench = spark.createDataFrame([("FUND", D(2022, 3, 2)), ("FUND", D(2022, 3, 4))], "etf string, date date")
    got = sorted((r.etf, r.date, r.n_event_rows) for r in panels.benchmark_coverage_gaps(feats, index_map, bench).collect())
    # 3-01 is before the fund's first bar and 3-07 after its last: not gaps
    assert got == [("FUND", D(2022, 3, 3), 2)]


def test_index_change_calendar_counts_a_twice_stored_page_once(spark):
    ann = spark.createDataFrame([
        (1, 1, D(2022, 3, 8), "S&P 500", "Addition", "AAA"),
        (1, 2, D(2022, 3, 8), "S&P 500", "Deletion", "ZZZ"),
        (2, 1, D(2022, 3, 8), "S&P 500", "Addition", "AAA"),   # page 2 is page 1 stored again
        (2, 2, D(2022, 3, 8), "S&P 500", "Deletion", "ZZZ"),
        (3, 1, D(2022, 3, 8), "S&P 500", "Addition", "AAA"),   # another release naming AAA again
        (3, 2, None, "S&P 500", "Addition", "NUL"),
        (3, 3, D(2022, 3, 8), None, "Addition", "NUL"),
    ], "page_id bigint, row_pos int, effective date, index_name string, action string, ticker string")
    pages = spark.createDataFrame([(1, "u1"), (2, "u1"), (3, "u3")], "page_id bigint, url string")
    got = [tuple(r) for r in events.index_change_calendar(ann, pages).collect()]
    assert got == [(D(2022, 3, 8), "S&P 500", 2, 1, 2)]


def test_event_windows_clip_month_ends_and_as_of(spark):
    adds = spark.createDataFrame([
        (1, 1, "AAA", D(2024, 3, 31), D(2024, 4, 5), "S&P 500", "Tech", "Index Review"),
        (2, 1, "AAA", D(2024, 3, 31), D(2024, 4, 5), "S&P MidCap 400", "Tech", "Index Review"),  # same event again
        (3, 1, "BBB", D(2024, 12, 20), D(2024, 12, 31), "S&P 500", "Energy", "Corporate Action"),
        (4, 1, "CCC", None, D(2024, 1, 31), "S&P 500", "Energy", "Corporate Action"),
    ], "page_id bigint, row_pos int, ticker string, announced date, effective date, index_name string, sector string, event_type string")
    got = {r.ticker: r for r in events.event_windows(adds, "2025-01-15").collect()}
    assert set(got) == {"AAA", "BBB"}
    assert (got["AAA"].start, got["AAA"].end) == (D(2024, 2, 29), D(2024, 5, 5))
    assert (got["BBB"].start, got["BBB"].end) == (D(2024, 11, 20), D(2025, 1, 14))
    first = {r.ticker: r.index_name for r in events.first_addition_rows(adds).collect()}
    assert first["AAA"] == "S&P 500"
