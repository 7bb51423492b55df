"""Delivered CSV price files read back into the stored table's shape give
the same bar table; headers are matched by name per file."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from inclusio.operators import rates
from inclusio.sources import csv_files, prices, tables

from same_rows import assert_same_rows

HEADER = ["Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]
SOURCE = ["bar_time", "open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def _cell(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return ""
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _write_files(lines: pd.DataFrame, folder: str) -> dict:
    """One CSV file per file name; every third file lists its columns in
    another order, files whose volume is null throughout leave the Volume
    column out, and one file arrives a second time in a subfolder."""
    os.makedirs(os.path.join(folder, "again"), exist_ok=True)
    shapes = {}
    for i, (name, part) in enumerate(sorted(lines.groupby("file_name"), key=lambda x: x[0])):
        part = part.sort_values("line_no")
        cols = list(zip(HEADER, SOURCE))
        if part["volume"].isna().all():
            cols = [c for c in cols if c[0] != "Volume"]
        if i % 3 == 1:
            cols = list(reversed(cols))
        text = ",".join(h for h, _ in cols) + "\n"
        for row in part.itertuples(index=False):
            text += ",".join(_cell(getattr(row, s)) for _, s in cols) + "\n"
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
        if i == 0:
            with open(os.path.join(folder, "again", name), "w") as f:
                f.write(text)
        shapes[name] = [h for h, _ in cols]
    return shapes


def test_price_csv_round_trip(spark, tiny_dir, tmp_path):
    stored = tables.price_files(spark, tiny_dir)
    pdf = stored.toPandas()
    folder = str(tmp_path / "prices")
    shapes = _write_files(pdf, folder)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a price file\n")

    read = csv_files.read_price_csv_folder(spark, folder, required=["Date", "Open", "High", "Low", "Close"])
    got = prices.event_price_ingest(read).collect()
    want = prices.event_price_ingest(stored).collect()
    assert len(want) > 100
    assert_same_rows(got, want, digits=12)

    # line numbers restart at 1 in every file, after the header
    first = read.groupBy("file_name").agg(F.min("line_no").alias("m")).where("m != 1").count()
    assert first == 0

    heads = {r.file_name: r for r in csv_files.price_csv_headers(spark, folder).collect()}
    assert set(heads) == set(shapes)
    for name, cols in shapes.items():
        assert heads[name].headers == cols
        assert heads[name].missing == ([] if "Volume" in cols else ["Volume"])
    # the default requirement leaves out files without a Volume column
    no_volume = {n for n, c in shapes.items() if "Volume" not in c}
    kept = {r.file_name for r in csv_files.read_price_csv_folder(spark, folder).select("file_name").distinct().collect()}
    assert kept == set(shapes) - no_volume


def test_rate_csv(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text("DATE,SOFR\n2022-01-04,.\n2022-01-03,0.05\n2022-01-05,0.06\n")
    series = rates.rate_series(csv_files.read_rate_csv(spark, str(path))).orderBy("date").collect()
    assert [(str(r.date), r.rate, r.obs_n) for r in series] == [("2022-01-03", 0.05, 1), ("2022-01-05", 0.06, 2)]


def test_quoted_cells_and_headers(spark, tmp_path):
    # Made up: quotes around headers, a date with a comma and an empty cell.
    text = '"Date",Open,"High",Low,Close,"Volume, shares",Volume\n"2022-03-04, 00:00",1.5,"2.5",1,"2","9, or 8",7\n2022-03-05,"",2,1,2,"",8\n'
    (tmp_path / "A_20220301_20220308_Price_Data.csv").write_text(text)
    got = csv_files.read_price_csv_folder(spark, str(tmp_path)).orderBy("line_no").select("bar_time", "open", "high", "volume").collect()
    assert [tuple(r) for r in got] == [("2022-03-04, 00:00", 1.5, 2.5, 7), ("2022-03-05", None, 2.0, 8)]
    assert csv_files.price_csv_headers(spark, str(tmp_path)).first().headers[5] == "Volume, shares"
