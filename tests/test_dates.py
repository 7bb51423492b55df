"""Date texts, price file names and bar times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from inclusio.functions.dates import (
    decode_price_file_name,
    encode_price_file_name,
    event_key_of_file,
    parse_event_date,
    utc_bar_date,
)
from inclusio.sources.prices import event_lines, price_file_names


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_event_date(spark):
    texts = [
        "March 4, 2022", "Mar 4, 2022", "Mar. 4, 2022", "Sept. 19, 2022", "sept 19, 2022", "SEPT. 19, 2022",
        "3/4/2022", "03/04/2022", "2022-03-04", " 2022-03-04 ", "TBD", "", None, "2022-13-01", "Feb 30, 2022",
        "Marc 4, 2022", "March. 4, 2022", "4 March 2022",
    ]
    got = _one_col(spark, texts, parse_event_date)
    d = dt.date
    assert got == [
        d(2022, 3, 4), d(2022, 3, 4), d(2022, 3, 4), d(2022, 9, 19), d(2022, 9, 19), d(2022, 9, 19),
        d(2022, 3, 4), d(2022, 3, 4), d(2022, 3, 4), d(2022, 3, 4), None, None, None, None, None,
        None, None, None,
    ]


def test_decode_and_encode_file_names(spark):
    names = [
        "ABC_20220304_20220318_Price_Data.csv",
        "BRK.B_20220304_20220318_Price_Data.csv",
        "AB_C_20220304_20220318_Price_Data.csv",
        "ABC_20221304_20220318_Price_Data.csv",
        "ABC_2022034_20220318_Price_Data.csv",
        "LGX_Price_Data.csv",
        "ABC_20220304_20220318_price_data.csv",
    ]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    rows = df.select(decode_price_file_name(F.col("file_name")).alias("k"), event_key_of_file(F.col("file_name")).alias("e")).collect()
    reasons = [r.k.reason for r in rows]
    assert reasons == [None, None, "parts", "date", "date", "parts", "suffix"]
    assert rows[1].k.ticker == "BRK.B" and rows[1].k.announced == dt.date(2022, 3, 4)
    # the cheap per-line key agrees on which names are usable
    assert [r.e.announced is not None and r.e.effective is not None for r in rows] == [r is None for r in reasons]
    back = df.limit(1).select(
        encode_price_file_name(F.lit("ABC"), F.lit("2022-03-04").cast("date"), F.lit("2022-03-18").cast("date"))
    ).first()[0]
    assert back == names[0]


def test_utc_bar_date_independent_of_session_zone(spark):
    texts = ["2022-03-04 00:00:00-05:00", "2022-03-04 00:00:00+01:00", "2022-03-04 00:00:00+00:00",
             "2022-03-04", "garbage", "2022-03-04 00:00:00"]
    want = [dt.date(2022, 3, 4), dt.date(2022, 3, 3), dt.date(2022, 3, 4), None, None, None]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _one_col(spark, texts, utc_bar_date) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_event_lines_keep_the_usable_names(spark):
    stems = ["ABC_20220304_20220318", "_20220304_20220318", "Ä.B_20220304_20220318", "A_B_20220304_20220318", "ABC_2022030_20220318",
             "ABC_20220304_202203180", "ABC-20220304_20220318", "ABC_20220230_20220318", "ABC_20220304_2022_318", "20220304_20220318", "A", ""]
    names = [f"{s}_Price_Data.csv" for s in stems] + ["ABC_20220304_20220318_Price_Data.txt", None]
    values = "open double, high double, low double, close double, volume long, dividends double"
    lines = spark.createDataFrame([(n, "t", *[None] * 6) for n in names], f"file_name string, bar_time string, {values}")
    key = ["ticker", "announced", "effective"]
    found = event_lines(lines)
    want = price_file_names(lines).where("valid and file_name is not null").select(*key).collect()
    assert len(want) == 3 and sorted(found.select(*key).collect()) == sorted(want)
    # A name that is split is split again for each part that is read.
    assert "split(" not in found._jdf.queryExecution().optimizedPlan().toString()
