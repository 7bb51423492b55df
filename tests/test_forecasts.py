"""Forecasts of first-day returns against a plain fit to all earlier events."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from inclusio.operators import forecasts

SCHEMA = "ticker string, announced date, effective date, date date, actual double, index_name string, sector string, event_type string, notice_days double, volatility double, log_adv double"


def _rows(seed=4):
    rnd, rows = random.Random(seed), []
    for i in range(240):
        year = rnd.choice([2019, 2020, 2022])
        day = dt.date(year, rnd.randint(1, 12), rnd.randint(1, 28))
        index = "new" if year == 2022 and i % 5 == 0 else rnd.choice("AB")
        # The notice period is the same for all events before 2022.
        notice = float(rnd.randint(2, 9)) if year == 2022 else 5.0
        volatility, adv = rnd.random() / 50, rnd.gauss(14, 2)
        rows.append((f"T{i}", day, day, day, volatility + adv / 100 + (index == "A") * 0.1 + rnd.gauss(0, 0.01), index, rnd.choice("xyz"), rnd.choice("pq"), notice, volatility, adv))
    return rows


def _plain(rows, year):
    """Predictions for a year by augmented least squares over whole rows."""
    train, test = [r for r in rows if r[3].year < year], [r for r in rows if r[3].year == year]
    seen = sorted({(c, r[c]) for r in train for c in (5, 6, 7)})
    numbers = np.array([r[8:] for r in train])
    mean, deviation = numbers.mean(0), numbers.std(0, ddof=1)
    deviation[numbers.min(0) == numbers.max(0)] = np.inf
    inputs = lambda rs: np.array([[1.0, *(float(r[c] == v) for c, v in seen), *((np.array(r[8:]) - mean) / deviation)] for r in rs])
    x = inputs(train)
    penalty = np.eye(x.shape[1])[1:]
    weights = np.linalg.lstsq(np.vstack([x, penalty]), np.array([r[4] for r in train] + [0.0] * len(penalty)), rcond=None)[0]
    return {r[0]: (p, len(train)) for r, p in zip(test, inputs(test) @ weights)}


def test_each_year_is_foreseen_from_earlier_ones(spark):
    rows = _rows()
    got = {r.ticker: (r.predicted, r.n_train) for r in forecasts.forecasts_by_year(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = _plain(rows, 2020) | _plain(rows, 2022)
    assert got.keys() == want.keys()
    for ticker, (predicted, n) in want.items():
        assert got[ticker] == (pytest.approx(predicted, abs=1e-9), n)


def test_few_or_no_events(spark):
    rows = _rows()
    first = next(r for r in rows if r[3].year == 2019)
    later = [r for r in rows if r[3].year == 2020]
    assert forecasts.forecasts_by_year(spark.createDataFrame(later, SCHEMA)).count() == 0
    assert forecasts.forecasts_by_year(spark.createDataFrame([], SCHEMA)).count() == 0
    got = forecasts.forecasts_by_year(spark.createDataFrame([first, *later], SCHEMA)).collect()
    assert len(got) == len(later) and {r.n_train for r in got} == {1}
    assert all(abs(r.predicted - first[4]) < 1e-9 for r in got)


def test_inputs_are_those_known_at_the_announcement(spark):
    day = dt.date(2022, 3, 1)
    after = [day + dt.timedelta(days=i) for i in range(-2, 3)]
    key = [(t, day, after[4]) for t in ("A", "NOVOL", "NOADV", "LATE")]
    panel = spark.createDataFrame([(*k, after[3], "I", "S", "E", 1, 0.5) for k in key] + [(*key[0], after[4], "I", "S", "E", 2, 0.7)], "ticker string, announced date, effective date, date date, index_name string, sector string, event_type string, day_n int, mean_ret double")
    bars = [(*key[0], after[0], 9.0, 0.9), (*key[0], after[2], 100.0, 0.2), (*key[0], after[3], 7.0, 0.7), (*key[1], after[0], 9.0, 0.9), (*key[1], after[2], 9.0, None), (*key[2], after[2], 0.0, 0.1), (*key[3], after[3], 9.0, 0.9)]
    features = spark.createDataFrame(bars, "ticker string, announced date, effective date, date date, adv double, volatility double")
    got = forecasts.day1_returns(panel, features).select("ticker", "actual", "notice_days", "volatility", F.round(F.exp("log_adv"), 6)).collect()
    assert [tuple(r) for r in got] == [("A", 0.5, 3.0, 0.2, 100.0)]
