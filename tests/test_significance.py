"""Chances against integration, and redraws against all possible ones."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import numpy as np
import pytest

from inclusio.operators import significance

from same_rows import assert_same_rows


def integrated_tail(t, freedom):
    x = np.linspace(-abs(t), abs(t), 200_001)
    scale = math.exp(math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)) / math.sqrt(freedom * math.pi)
    return 1 - float(np.trapezoid(scale * (1 + x * x / freedom) ** (-(freedom + 1) / 2), x))


@pytest.mark.parametrize("freedom", [1, 2, 3, 10, 77, 900])
def test_t_distribution(freedom):
    for t in (0.001, 0.4, -1.0, 2.0, 3.5):
        assert significance.t_tail(t, freedom) == pytest.approx(integrated_tail(t, freedom), abs=1e-8)
    assert significance.t_tail(0.0, freedom) == pytest.approx(1.0)


def test_cohorts(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(1, 9), rnd.choice("AB"), "x", dt.date(2022, 1, rnd.randint(1, 9)), rnd.gauss(0.4, 1)) for _ in range(200)]
    rows += [(20, "A", "x", dt.date(2022, 1, 1), 1.0), (21, "A", "x", dt.date(2022, 1, 1), 1.0), (21, "A", "x", dt.date(2022, 1, 2), 1.0), (1, None, "x", dt.date(2022, 1, 2), 1.0)]
    cohorts = {}
    for day, index, kind, date, v in rows:
        if index:
            cohorts.setdefault((day, index, kind), {}).setdefault(date, []).append(v)
    tests = {}
    for key, dates in cohorts.items():
        means = [statistics.mean(v) for v in dates.values()]
        sd = statistics.stdev(means) if len(means) > 1 else 0
        t = statistics.mean(means) * len(means) ** 0.5 / sd if sd else None
        tests[key] = (sum(map(len, dates.values())), len(means), statistics.mean(means), t, integrated_tail(t, len(means) - 1) if sd else None)
    ps = sorted(t[-1] for t in tests.values() if t[-1] is not None)
    adjusted = {p: min(1.0, min(q * len(ps) / (i + 1) for i, q in enumerate(ps) if q >= p)) for p in ps}
    got = significance.cohort_significance(spark.createDataFrame(rows, "day_n int, index_name string, event_type string, date date, v double"), "s", "v")
    assert_same_rows(got.collect(), [("s", *k, *t, adjusted.get(t[-1])) for k, t in tests.items()], digits=5)


def test_redraws(spark):
    days = [-3.0, -1.0, 2.0, 2.5, 4.0]
    rows = [("a", d) for d in days] + [("one", 5.0), ("flat", 1.0), ("flat", 1.0)]
    ledgers = spark.createDataFrame(rows, "config_id string, net_pnl double")
    got = {r.config_id: r for r in significance.portfolio_confidence(ledgers, seed=3).collect()}
    totals = np.array([sum(d) for d in itertools.product(days, repeat=5)])
    a = got["a"]
    assert (a.n_days, a.net_pnl) == (5, 4.5) and a.loss_chance == pytest.approx((totals < 0).mean(), abs=0.02)
    assert np.percentile(totals, 1.5) <= a.net_pnl_low <= np.percentile(totals, 3.5)
    assert np.percentile(totals, 96.5) <= a.net_pnl_high <= np.percentile(totals, 98.5)
    assert a.sharpe_low < 0 < a.sharpe_high
    assert tuple(got["one"]) == ("one", 1, 5.0, 5.0, 5.0, None, None, 0.0) and got["flat"].sharpe_low is None
    again = significance.portfolio_confidence(ledgers.repartition(7), seed=3).collect()
    assert {r.config_id: r for r in again} == got
