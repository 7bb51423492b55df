"""Rates, trade selection, sizing, costs, ledgers and metrics against a
plain-Python statement of the rules on a small hand-built panel."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from inclusio.operators import portfolio, rates

from same_rows import assert_same_rows

D = dt.date

RAW_RATES = [("2022-01-05", "0.05"), ("2022-01-03", "0.10"), ("2022-01-04", "."), ("2022-01-06", "0.20"),
             ("2022-01-07", "0.30"), ("2022-01-10", "0.40"), ("2022-01-11", "0.50"), ("2022-01-12", "0.60"),
             ("bad", "1.0")]


def _series(spark):
    raw = spark.createDataFrame(RAW_RATES, "obs_date string, sofr string")
    return rates.rate_series(raw)


def test_rate_series(spark):
    got = [tuple(r) for r in _series(spark).orderBy("date").collect()]
    assert got == [(D(2022, 1, 3), 0.10, 1), (D(2022, 1, 5), 0.05, 2), (D(2022, 1, 6), 0.20, 3),
                   (D(2022, 1, 7), 0.30, 4), (D(2022, 1, 10), 0.40, 5), (D(2022, 1, 11), 0.50, 6),
                   (D(2022, 1, 12), 0.60, 7)]


def test_asof_and_trailing(spark):
    series = _series(spark)
    dates = spark.createDataFrame([(D(2022, 1, 1),), (D(2022, 1, 4),), (D(2022, 1, 4),), (D(2022, 1, 9),),
                                   (D(2022, 1, 12),), (D(2022, 3, 1),)], "date date")
    asof = {r.date: (r.rate_date, r.rate) for r in rates.asof_rate(dates, series).collect()}
    assert asof == {D(2022, 1, 1): (None, None), D(2022, 1, 4): (D(2022, 1, 3), 0.10),
                    D(2022, 1, 9): (D(2022, 1, 7), 0.30), D(2022, 1, 12): (D(2022, 1, 12), 0.60),
                    D(2022, 3, 1): (D(2022, 1, 12), 0.60)}
    trail = {r.date: (r.n_obs, r.rate_sum) for r in rates.trailing_rate_sum(dates, series, 6).collect()}
    assert trail[D(2022, 1, 1)] == (0, None)
    assert trail[D(2022, 1, 4)][0] == 1 and trail[D(2022, 1, 4)][1] == pytest.approx(0.6)
    # 0.10, 0.05, 0.20, 0.30 and the earliest twice more
    assert trail[D(2022, 1, 9)][0] == 4 and trail[D(2022, 1, 9)][1] == pytest.approx(0.85)
    assert trail[D(2022, 3, 1)] == (6, pytest.approx(0.05 + 0.2 + 0.3 + 0.4 + 0.5 + 0.6))


PANEL = ("ticker string, announced date, effective date, date date, open double, close double, volume bigint, "
         "adv double, volatility double, index_name string, event_type string, day_n int, "
         "prev_close double, prev_close_6 double, sector string")

CONFIGS = [
    ("M1", "momentum", ["DJIA"], 1, "Corporate Action", "long"),
    ("M2", "momentum", ["S&P 500"], 1, None, "long"),
    ("R1", "reversion", ["DJIA"], 7, "Index Review", "short"),
    ("R2", "reversion", [], 2, None, "long"),
]
CONFIG_SCHEMA = "config_id string, study string, exclude_indices array<string>, day_n int, event_type string, side string"


def _panel_rows(seed):
    rnd = random.Random(seed)
    rows = []
    days = [D(2022, 1, 3) + dt.timedelta(days=i) for i in range(12)]
    for e in range(40):
        idx = [None, "S&P 500", "DJIA", "S&P MidCap 400"][e % 4]
        typ = ["Corporate Action", "Index Review"][e % 2 if e % 3 else 0]
        d = days[e % len(days)] if e != 5 else D(2021, 12, 1)  # one trade before any rate
        n = [1, 2, 7][e % 3]
        o = rnd.uniform(10, 200)
        c = o * rnd.uniform(0.95, 1.05)
        vol = rnd.choice([None, rnd.randint(10_000, 5_000_000)])
        adv = rnd.choice([None, 0.0, rnd.uniform(50_000, 9_000_000), rnd.uniform(5e7, 9e7)])
        vty = rnd.choice([None, rnd.uniform(0.005, 0.05)])
        rows.append((f"T{e}", d - dt.timedelta(days=20), d - dt.timedelta(days=n), d, o, c, vol, adv, vty, idx, typ,
                     n, c * rnd.uniform(0.9, 1.1), c * rnd.uniform(0.9, 1.1), [None, "Energy", "Utilities"][e % 3]))
    return rows


def _rate_lists():
    obs = sorted((D.fromisoformat(d), float(r)) for d, r in RAW_RATES if d != "bad" and r != ".")
    return obs


def _asof(d, obs):
    before = [r for od, r in obs if od <= d]
    return before[-1] if before else None


def _trail(d, obs, k=6):
    before = [r for od, r in obs if od <= d][-k:]
    if not before:
        return None
    return sum(before) + (k - len(before)) * before[0]


def _expected(rows, cap=5e6, alpha=0.2, beta=0.7):
    obs = _rate_lists()
    ledgers, metrics = [], {}
    for cid, study, excl, day, typ, side in CONFIGS:
        trades = [r for r in rows if r[11] == day and (r[9] is None or r[9] not in excl) and (typ is None or r[10] == typ)]
        by_day = {}
        for r in trades:
            by_day.setdefault(r[3], []).append(r)
        days = []
        for d in sorted(by_day):
            sized = []
            for r in by_day[d]:
                o, c, vol, adv, vty, pc, pc6 = r[4], r[5], r[6], r[7], r[8], r[12], r[13]
                entry = o if study == "momentum" else (pc6 if side == "short" else pc)
                cands = [x for x in (None if adv is None else adv * 0.01, None if vol is None else float(vol)) if x is not None]
                shares = min(cands) if cands else None
                pos = None if shares is None else shares * entry
                sized.append([r, shares, pos, entry])
            total = sum(s[2] for s in sized if s[2] is not None)
            scale = cap / total if total > cap else 1.0
            pos_sum = proceeds = gross = comm = slip = 0.0
            for r, shares, pos, entry in sized:
                if shares is None:
                    continue
                shares, pos = shares * scale, pos * scale
                pr = shares * r[5]
                pos_sum += pos
                proceeds += pr
                gross += (pos - pr) if side == "short" else (pr - pos)
                comm += 2 * shares * 0.01
                p = r[4] if study == "momentum" else r[12]
                if r[7] and r[8] is not None:
                    slip += alpha * (shares / r[7]) ** beta * (p + r[5]) * r[8]
            slip *= len(sized)
            if side == "short":
                t = _trail(d, obs)
                fin = 0.0 if t is None else (t / 100 + 6 * 0.01) / 365 * pos_sum
            else:
                rt = _asof(d, obs)
                fin = 0.0 if rt is None else (rt / 100 + 0.015) / 365 * pos_sum
            days.append([cid, d, pos_sum, proceeds, gross, comm, slip, fin, gross - comm - slip - fin])
        cum = 0.0
        for row in days:
            cum += row[-1]
            ledgers.append((*row, cum))
        if days:
            p = [x[-1] for x in days]
            x = [x[2] for x in days]
            n = len(p)
            sd = statistics.stdev(p) if n > 1 else None
            ir = None if not sd else statistics.mean(p) / sd
            mx = statistics.mean(x)
            metrics[cid] = (cid, ir, None if ir is None else math.sqrt(252) * ir,
                            min(p) / mx if mx else None, sum(p) * 252 / n / sum(x) if sum(x) else None,
                            sum(p) / sum(x) if sum(x) else None, mx / sum(x) if sum(x) else None)
    return ledgers, list(metrics.values())


def _run(spark, rows, **kw):
    panel = spark.createDataFrame(rows, PANEL)
    runs = portfolio.runs_from_configs(spark.createDataFrame(CONFIGS, CONFIG_SCHEMA), **kw)
    trades = portfolio.select_trades(panel, runs, "momentum").unionByName(
        portfolio.select_trades(panel, runs, "reversion"))
    costed = portfolio.with_slippage(portfolio.size_trades(trades))
    return portfolio.ledger(costed, _series(spark)), costed


@pytest.mark.parametrize("seed", [1, 2])
def test_ledger_and_metrics(spark, seed):
    rows = _panel_rows(seed)
    ledgers, costed = _run(spark, rows)
    want_ledger, want_metrics = _expected(rows)
    assert len(want_ledger) > 10
    assert_same_rows(ledgers.select(*portfolio.LEDGER).collect(), want_ledger, digits=6)
    got_metrics = portfolio.metrics(ledgers).select("config_id", *portfolio.METRICS).collect()
    assert_same_rows(got_metrics, want_metrics, digits=9)
    # the cap holds on every day and the last running total is the sum of days
    over = ledgers.where(F.col("position") > 5e6 * (1 + 1e-12)).count()
    assert over == 0
    per_run = {}
    for r in ledgers.orderBy("config_id", "date").collect():
        per_run.setdefault(r.config_id, []).append(r)
    for days in per_run.values():
        assert days[-1].cum_net_pnl == pytest.approx(sum(d.net_pnl for d in days), rel=1e-9, abs=1e-6)


def test_cap_and_costs_parameters(spark):
    rows = _panel_rows(3)
    ledgers, _ = _run(spark, rows, cap=1e6, alpha=0.4, beta=1.0)
    want_ledger, _ = _expected(rows, cap=1e6, alpha=0.4, beta=1.0)
    assert_same_rows(ledgers.select(*portfolio.LEDGER).collect(), want_ledger, digits=6)


def test_long_and_short_gross_are_opposite(spark):
    rows = [r[:12] + (r[4], r[4], r[14]) for r in _panel_rows(4)]  # equal entry prices on both sides
    panel = spark.createDataFrame(rows, PANEL)
    confs = [("L", "reversion", [], 1, None, "long"), ("S", "reversion", [], 1, None, "short")]
    runs = portfolio.runs_from_configs(spark.createDataFrame(confs, CONFIG_SCHEMA))
    sized = portfolio.size_trades(portfolio.select_trades(panel, runs, "reversion"))
    by = {}
    for r in sized.collect():
        by.setdefault((r.ticker, r.date), {})[r.config_id] = r.gross_pnl
    assert by
    for v in by.values():
        if v["L"] is not None:
            assert v["L"] == pytest.approx(-v["S"])


def test_unknown_side_is_rejected(spark):
    configs = spark.createDataFrame([("X", "reversion", [], 1, None, "sideways")], CONFIG_SCHEMA)
    with pytest.raises(ValueError):
        portfolio.check_configs(configs)


def test_only_index_equals_excluding_the_others(spark):
    rows = _panel_rows(5)
    panel = spark.createDataFrame(rows, PANEL)
    found = sorted({r[9] for r in rows if r[9] is not None})
    confs = []
    for idx in found:
        others = [x for x in found if x != idx]
        confs.append((f"ex|{idx}", "momentum", others, 1, None, "long", None))
        confs.append((f"only|{idx}", "momentum", [], 1, None, "long", idx))
    runs = portfolio.runs_from_configs(spark.createDataFrame(confs, CONFIG_SCHEMA + ", only_index string"))
    picked = portfolio.select_trades(panel, runs, "momentum").select("config_id", "ticker", "date").collect()
    by = {}
    for r in picked:
        by.setdefault(r.config_id, set()).add((r.ticker, r.date))
    for idx in found:
        assert by.get(f"ex|{idx}") == by.get(f"only|{idx}")
    assert any(by.values())


def test_daily_slippage_plain_sum(spark):
    rows = _panel_rows(6)
    _, costed = _run(spark, rows)
    repeated = {(r.config_id, r.date): (r.n_trades, r.slippage) for r in portfolio.daily_slippage(costed).collect()}
    plain = {(r.config_id, r.date): r.slippage for r in portfolio.daily_slippage(costed, repeat_per_trade=False).collect()}
    sums = {}
    for r in costed.collect():
        sums.setdefault((r.config_id, r.date), 0.0)
        sums[(r.config_id, r.date)] += r.slippage or 0.0
    assert set(plain) == set(sums) == set(repeated)
    for k, total in sums.items():
        assert plain[k] == pytest.approx(total, rel=1e-12, abs=1e-15)
        assert repeated[k][1] == pytest.approx(total * repeated[k][0], rel=1e-12, abs=1e-15)


def test_drawdown_episodes(spark):
    day = lambda n: dt.date(2022, 1, n)
    pnl = {"a": [-1.0, -3.0, 2.0, 5.0, 4.0, 1.0, 1.0], "b": [1.0, 2.0]}
    rows = [(c, day(i + 1), x) for c, values in pnl.items() for i, x in enumerate(values)]
    got = portfolio.drawdown_episodes(spark.createDataFrame(rows, "config_id string, date date, cum_net_pnl double")).collect()
    assert sorted(map(tuple, got)) == [("a", day(1), day(2), day(3), 0.0, 3.0, 2), ("a", day(5), day(6), None, 5.0, 4.0, 3)]


def test_trailing_sum_before_the_first_rate_counts_none(spark):
    early = spark.createDataFrame([(dt.date(1999, 1, 1),)], "date date")
    got = rates.trailing_rate_sum(early, _series(spark)).first()
    assert (got.n_obs, got.rate_sum) == (0, None)


def test_slippage_for_several_alphas(spark):
    trades = [("r", "c", "momentum", "long", 10.0, 11.0, 1.0, 0.1, slippage) for slippage in (2.0, None, 3.0)]
    columns = "run_id string, config_id string, study string, side string, position double, proceeds double, gross_pnl double, commission double, slippage double"
    costed = spark.createDataFrame(trades, columns).withColumn("date", F.lit("2024-01-02").cast("date"))
    days = portfolio.for_alphas(portfolio.daily_totals(costed), [0.1, 0.4])
    assert_same_rows(days.select("run_id", "alpha", "n_trades", "position", "_slip_sum").collect(), [("r|0.1", 0.1, 3, 30.0, 0.5), ("r|0.4", 0.4, 3, 30.0, 2.0)])


def _trades(spark, rows, **kw):
    panel = spark.createDataFrame(rows, PANEL)
    runs = portfolio.runs_from_configs(spark.createDataFrame(CONFIGS, CONFIG_SCHEMA), **kw)
    return portfolio.select_trades(panel, runs, "momentum").unionByName(portfolio.select_trades(panel, runs, "reversion"))


def test_each_convention_changes_one_thing(spark):
    trades, series = _trades(spark, _panel_rows(6)).persist(), _series(spark)
    closes = trades.groupBy("ticker", "announced", "effective").agg((F.first("close") * 1.5).alias("day1_close"))

    def alone(priced, **options):
        return {r.config_id: (r.final_cum_net_pnl, r.sharpe_ratio, r.annualized_return, r.n_days) for r in portfolio.metrics(
            portfolio.ledger(portfolio.with_slippage(portfolio.size_trades(priced)), series, **options)).collect()}

    at_close = trades.join(closes, ["ticker", "announced", "effective"]).withColumn(
        "entry", F.when(F.col("study") == "reversion", F.col("day1_close")).otherwise(F.col("entry")))
    plain = alone(trades)
    want = {
        "default": plain,
        "slippage_once": alone(trades, repeat_per_trade=False),
        "slippage_entry": alone(trades.withColumn("impact_price", F.col("entry"))),
        "day1_entry": alone(at_close),
        "average_capital": {c: (p, s, None if a is None else a * n, n) for c, (p, s, a, n) in plain.items()},
    }
    got = portfolio.convention_results(trades, closes, series).collect()
    assert_same_rows(got, [(c, name, *values[:3]) for name, found in want.items() for c, values in found.items()])
    changed = {name: {c for c in plain if found[c][:3] != pytest.approx(plain[c][:3], nan_ok=True)} for name, found in want.items()}
    assert changed["slippage_entry"] <= {"R1"} and changed["day1_entry"] <= {"R1", "R2"}  # shorts; reversion trades
    assert changed["slippage_once"] and changed["day1_entry"] and changed["average_capital"] and not changed["default"]


def test_attribution_adds_up(spark):
    sized = portfolio.size_trades(_trades(spark, _panel_rows(7))).persist()
    want = {}
    for r in sized.collect():
        won = r.entry is not None and (r.close < r.entry if r.side == "short" else r.close > r.entry)
        for key in (("total", "all"), ("year", str(r.date.year)), ("index_name", r.index_name), ("sector", r.sector), ("event_type", r.event_type)):
            sums = want.setdefault((r.config_id, *key), [0, 0, 0.0, 0.0, 0.0])
            for i, v in enumerate((1, int(won), r.position, r.gross_pnl, r.commission)):
                sums[i] += v or 0
    got = portfolio.pnl_attribution(sized).collect()
    assert_same_rows(got, [(*k, *v) for k, v in want.items()])
    assert any(r.value is None for r in got)


def test_capital_counts_open_trades_day_by_day(spark):
    days = [D(2022, 1, 3) + dt.timedelta(days=i) for i in range(0, 24, 2)]
    bars = [(t, D(2022, 1, 1), D(2022, 1, 5), d) for t in "AB" for d in (days if t == "A" else days[::2])]
    # Made-up trades: one without a position, and one whose event has few bars before it.
    trades = [("M", "momentum", "long", "A", 5, 10.0), ("L", "reversion", "long", "A", 5, 20.0), ("L", "reversion", "long", "B", 4, 5.0),
              ("S", "reversion", "short", "A", 8, 40.0), ("S", "reversion", "short", "A", 9, 2.0), ("S", "reversion", "short", "B", 2, 1.0),
              ("S", "reversion", "short", "B", 5, None)]
    own = {t: [b[3] for b in bars if b[0] == t] for t in "AB"}
    want = {}
    for c, study, side, t, at, position in trades:
        back = 0 if study == "momentum" else 6 if side == "short" else 1
        for d in own[t][max(0, at - back) : at + 1] if position is not None else []:
            n, capital = want.get((c, d), (0, 0.0))
            want[c, d] = (n + 1, capital + position)
    key = "ticker string, announced date, effective date, date date"
    sized = spark.createDataFrame([(t, D(2022, 1, 1), D(2022, 1, 5), own[t][at], c, study, side, p) for c, study, side, t, at, p in trades],
                                  f"{key}, config_id string, study string, side string, position double")
    got = portfolio.capital_in_use(sized, spark.createDataFrame(bars, key), cap=10.0).collect()
    assert_same_rows(got, [(c, d, n, x, x / 10) for (c, d), (n, x) in want.items()])
