"""Cohort statistics, exact and sketch percentiles, kernel densities and
the reversion screen."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inclusio.operators import cohorts
from inclusio.operators.quantiles import exact_percentiles

from same_rows import assert_same_rows

PANEL = "day_n int, index_name string, event_type string, mean_ret double, excess_ret double"


def _panel_rows(seed=1):
    rnd = random.Random(seed)
    rows = []
    sizes = {(1, "S&P 500", "Index Review"): 1, (1, "S&P 500", "Corporate Action"): 2,
             (2, "S&P 500", "Corporate Action"): 3, (1, "S&P MidCap 400", "Index Review"): 4000,
             (3, "S&P MidCap 400", "Index Review"): 57}
    for (d, i, t), n in sizes.items():
        for k in range(n):
            v = round(rnd.gauss(0.001, 0.02), 6) if k % 5 else 0.0125  # repeated values
            rows.append((d, i, t, v, v - 0.001))
    rows += [(None, "S&P 500", "Index Review", 0.5, 0.5), (1, None, "Index Review", 0.5, 0.5),
             (1, "S&P 500", None, 0.5, 0.5)]
    return rows


def _stats(values):
    a = np.array(values, dtype=float)
    pct = [float(np.percentile(a, p, method="linear")) for p in (5, 25, 50, 75, 95)]
    sd = float(np.std(a, ddof=1)) if len(a) > 1 else None
    return [len(a), float(a.mean()), pct[2], sd, float(a.min()), float(a.max()), *pct]


def _want(rows, col=3):
    groups = {}
    for r in rows:
        if None in r[:3]:
            continue
        groups.setdefault(r[:3], []).append(r[col])
    return {k: _stats(v) for k, v in groups.items()}


def test_momentum_cohort_stats(spark):
    rows = _panel_rows()
    df = spark.createDataFrame(rows, PANEL).repartition(5)
    got = cohorts.momentum_cohort_stats(df).collect()
    want = [(*k, *v) for k, v in _want(rows).items()]
    assert_same_rows(got, want, digits=9)


def test_reversion_cohort_stats(spark):
    rows = _panel_rows(2)
    got = cohorts.reversion_cohort_stats(spark.createDataFrame(rows, PANEL)).collect()
    raw, net = _want(rows, 3), _want(rows, 4)
    assert_same_rows(got, [(*k, *raw[k], *net[k]) for k in raw], digits=9)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=300))
def test_exact_percentiles_property(spark, pairs):
    df = spark.createDataFrame([(g, float(v)) for g, v in pairs], "g int, v double")
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    got = {r.g: [r.a, r.b, r.c, r.d, r.e] for r in exact_percentiles(df, ["g"], "v", probs, list("abcde")).collect()}
    groups = {}
    for g, v in pairs:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        want = [float(np.percentile(vs, p * 100, method="linear")) for p in probs]
        assert got[g] == pytest.approx(want, rel=1e-12, abs=1e-12)
        assert got[g] == sorted(got[g])


@pytest.mark.parametrize("value", ["rand(3)", "cast(rand(3) * 40 as int)", "if(id % 4 = 0, id, 7)", "log(rand(3))"])
def test_exact_percentiles_of_a_large_group(spark, value):
    df = spark.range(1_300_000).selectExpr("if(id % 50 = 0, 'small', 'large') as g", f"cast({value} as double) as v")
    probs = [0.95, 0.0, 0.05, 0.5, 0.5001, 1.0]
    want = df.groupBy("g").agg(F.percentile("v", probs).alias("p"), F.count("v").alias("n"))
    got = exact_percentiles(df, ["g"], "v", probs, list("abcdef"), extra_aggs=[F.count("_v").alias("n")])
    got = {r.g: ([r.a, r.b, r.c, r.d, r.e, r.f], r.n) for r in got.collect()}
    assert got.keys() == {"small", "large"}
    for r in want.collect():
        assert got[r.g] == (pytest.approx(r.p, rel=1e-12), r.n)


def test_cohort_stats_approx_ranks(spark):
    rows = _panel_rows(3)
    df = spark.createDataFrame(rows, PANEL)
    exact = {tuple(r[:3]): r for r in cohorts.momentum_cohort_stats(df).collect()}
    approx = {tuple(r[:3]): r for r in cohorts.cohort_stats_approx(df).collect()}
    assert set(exact) == set(approx)
    groups = {}
    for r in rows:
        if None not in r[:3]:
            groups.setdefault(r[:3], []).append(r[3])
    for k, a in approx.items():
        e = exact[k]
        for c in ("count", "mean", "std_dev", "min", "max"):
            assert a[c] == pytest.approx(e[c], rel=1e-9) if e[c] is not None else a[c] is None
        vs = sorted(groups[k])
        n = len(vs)
        for name, p in zip(["p05", "p25", "p50", "p75", "p95"], cohorts.PERCENTILES):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(vs) if v == a[name]]
            assert ranks and min(abs(i - target) for i in ranks) <= max(1.0, 0.01 * n)
        assert a["median"] == a["p50"]


def test_density_integrates_to_one(spark):
    rows = _panel_rows(4)
    dens = cohorts.cohort_density(spark.createDataFrame(rows, PANEL), "reversion", ["mean_ret", "excess_ret"])
    curves = {}
    for r in dens.collect():
        curves.setdefault((r.day_n, r.index_name, r.event_type, r.measure), []).append((r.grid_pos, r.x, r.density))
    # a cohort of one value is left out; the others give both measures
    assert (1, "S&P 500", "Index Review", "mean_ret") not in curves
    assert len(curves) == 8
    for pts in curves.values():
        pts.sort()
        assert [p[0] for p in pts] == list(range(cohorts.GRID_POINTS))
        xs = np.array([p[1] for p in pts])
        ys = np.array([p[2] for p in pts])
        assert abs(float(np.trapezoid(ys, xs)) - 1.0) < 0.02


def test_density_matches_formula(spark):
    vals = [0.01, 0.02, 0.02, 0.05]
    df = spark.createDataFrame([(1, "I", "T", v, v) for v in vals], PANEL)
    got = sorted(cohorts.cohort_density(df, "momentum", ["mean_ret"]).collect(), key=lambda r: r.grid_pos)
    n, s = len(vals), float(np.std(vals, ddof=1))
    h = s * n ** -0.2
    xs = np.linspace(min(vals) - 3 * h, max(vals) + 3 * h, 200)
    want = [float(np.mean([math.exp(-((x - v) / h) ** 2 / 2) for v in vals]) / (h * math.sqrt(2 * math.pi))) for x in xs]
    assert [r.x for r in got] == pytest.approx(list(xs), rel=1e-9)
    assert [r.density for r in got] == pytest.approx(want, rel=1e-9)


STATS = ("day_n int, index_name string, event_type string, count bigint, mean double, net_mean double")


def _stats_df(spark):
    rows = [
        (1, "A", "T", 10, 0.01, -0.02), (2, "A", "T", 50, 0.03, 0.0), (3, "A", "T", 49, 0.02, 0.0),
        (4, "A", "T", 80, -0.01, 0.0),
        (1, "B", "T", 3, -0.01, 0.02), (2, "B", "T", 60, -0.02, 0.0), (5, "B", "T", 70, 0.01, 0.0),
        (1, "C", "T", 9, 0.0, 0.0), (2, "C", "T", 90, 0.5, 0.0),
        (1, "D", "T", 9, 0.0, None), (2, "D", "T", 90, -0.5, 0.0),
    ]
    return spark.createDataFrame(rows, STATS)


def test_day1_candidates(spark):
    stats = _stats_df(spark)
    longs = cohorts.day1_candidates(stats, 1, "negative").collect()
    shorts = cohorts.day1_candidates(stats, 1, "positive").collect()
    assert [(r.index_name, r.side) for r in longs] == [("A", "long")]
    assert [(r.index_name, r.side) for r in shorts] == [("B", "short")]
    with pytest.raises(ValueError):
        cohorts.day1_candidates(stats, 1, "zero")


def test_reversion_candidates(spark):
    got = cohorts.reversion_candidates(_stats_df(spark)).collect()
    assert sorted((r.index_name, r.day_n, r.side) for r in got) == [("A", 2, "long"), ("B", 2, "short")]
    assert "side" in cohorts.reversion_candidates(_stats_df(spark), min_count=49).columns
    assert len(cohorts.reversion_candidates(_stats_df(spark), min_count=49).collect()) == 3
