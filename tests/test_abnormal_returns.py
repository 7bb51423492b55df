"""Abnormal returns against a regression in plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from inclusio.operators import panels

from same_rows import assert_same_rows

SCHEMA = "ticker string, announced date, effective date, date date, close double, bench_close double, index_name string, event_type string"


def _bars(seed):
    """Made-up events: some with gaps and zeros, one with few bars before the
    announcement, one whose fund stands still."""
    rnd, rows = random.Random(seed), []
    for e in range(12):
        announced = dt.date(2022, 3, 1)
        close, fund = 50.0, 100.0
        for i in range(40 if e != 3 else 14):
            date = announced + dt.timedelta(days=i - (20 if e != 3 else 5))
            close, fund = close * rnd.uniform(0.95, 1.06), fund if e == 4 else fund * rnd.uniform(0.98, 1.02)
            shown = rnd.choice([None, 0.0]) if rnd.random() < 0.05 else close
            rows.append((f"T{e}", announced, announced, date, shown, None if rnd.random() < 0.05 else fund, None if e == 5 else f"I{e % 2}", "x"))
    return rows


def _expected(rows):
    cells = {}
    for ticker in {r[0] for r in rows}:
        bars = sorted((r for r in rows if r[0] == ticker), key=lambda r: r[3])
        shift = sum(b[3] <= b[1] for b in bars)
        pairs = {}
        for i in range(1, len(bars)):
            (c0, f0), (c1, f1) = bars[i - 1][4:6], bars[i][4:6]
            if c0 and f0 and c1 is not None and f1 is not None:
                pairs[i + 1 - shift] = (c1 / c0 - 1, f1 / f0 - 1)
        fit = [p for day, p in pairs.items() if day <= 0]
        if len(fit) < 10 or len({b for _, b in fit}) == 1:
            continue
        slope, intercept = statistics.linear_regression([b for _, b in fit], [r for r, _ in fit])
        total = 0.0
        for day in sorted(d for d in pairs if d > 0):
            abnormal = pairs[day][0] - intercept - slope * pairs[day][1]
            total += abnormal
            if bars[0][6]:
                cells.setdefault((day, bars[0][6], "x"), []).append((abnormal, total))
    for key, found in cells.items():
        cars = [c for _, c in found]
        sd = statistics.stdev(cars) if len(cars) > 1 else 0
        yield *key, len(found), statistics.mean(a for a, _ in found), statistics.mean(cars), statistics.mean(cars) * len(cars) ** 0.5 / sd if sd else None


def test_equals_plain_regression(spark):
    rows = _bars(1)
    want = list(_expected(rows))
    assert len(want) > 20
    assert_same_rows(panels.abnormal_return_study(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect(), want, digits=8)
