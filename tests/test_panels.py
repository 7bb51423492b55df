"""Per-event features and both study panels against a plain-Python
statement of their rules, on hand-built bars with nulls, a zero open and
two overlapping events of one ticker."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from inclusio.operators import events, panels

from same_rows import assert_same_rows

D = dt.date
KEY_A = ("AAA", D(2022, 3, 1), D(2022, 3, 8))
KEY_B = ("AAA", D(2022, 3, 4), D(2022, 3, 19))  # overlaps A; effective on a Saturday
KEY_C = ("CCC", D(2022, 3, 10), D(2022, 3, 10))  # announced and effective on one day


def _weekdays(start, end):
    d = start
    while d < end:
        if d.weekday() < 5:
            yield d
        d += dt.timedelta(days=1)


def _bars():
    rnd = random.Random(7)
    rows = []
    for key, meta in ((KEY_A, ("S&P 500", "Tech", "Index Review")), (KEY_B, ("S&P MidCap 400", None, "Corporate Action")),
                      (KEY_C, (None, "Energy", "Corporate Action"))):
        price = 50.0
        for i, d in enumerate(_weekdays(key[1] - dt.timedelta(days=28), key[2] + dt.timedelta(days=31))):
            o = round(price * (1 + rnd.uniform(-0.02, 0.02)), 4)
            c = round(o * (1 + rnd.uniform(-0.03, 0.03)), 4)
            price = c
            v = rnd.randint(1000, 5000)
            if i % 9 == 4:
                c = None
            if i % 7 == 2:
                v = None
            if key == KEY_B and i == 0:
                o = 0.0
            rows.append((*key, d, o, o + 1, o - 1, c, v, *meta))
    return rows


SCHEMA = ("ticker string, announced date, effective date, date date, open double, high double, low double, "
          "close double, volume bigint, index_name string, sector string, event_type string")


def _div(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


def _by_event(rows):
    out = {}
    for r in rows:
        out.setdefault(r[:3], []).append(r)
    return {k: sorted(v, key=lambda r: r[3]) for k, v in out.items()}


def _features(rows):
    res = []
    for key, rs in _by_event(rows).items():
        rets = []
        for i, r in enumerate(rs):
            o, c, v = r[4], r[7], r[8]
            vols = [x[8] for x in rs[max(0, i - 19): i + 1] if x[8] is not None]
            adv = sum(vols) / len(vols) if vols else None
            if i == 0:
                ret = _div(None if c is None or o is None else c - o, o)
            else:
                earlier = [x[7] for x in rs[:i] if x[7] is not None]
                prev = earlier[-1] if earlier else None
                ret = None if prev is None else (0.0 if c is None else (None if prev == 0 else c / prev - 1))
            rets.append(ret)
            window = [x for x in rets[max(0, i - 19): i + 1] if x is not None]
            vol = statistics.stdev(window) if len(window) >= 2 else None
            res.append((*r, adv, ret, vol))
    return res


def _momentum(feats):
    res = []
    for key, rs in _by_event(feats).items():
        win = [r for r in rs if key[1] < r[3] <= key[2]]
        for i, r in enumerate(win):
            n = i + 1
            if n == 1:
                day_ret = 0.0
            else:
                earlier = [x[7] for x in win[:i] if x[7] is not None]
                day_ret = _div(r[7], earlier[-1] if earlier else None)
                day_ret = None if day_ret is None else day_ret - 1
            g = _div(r[7], win[0][4])
            mean_ret = None if g is None else (g - 1) / n
            if day_ret is not None and mean_ret is not None:
                res.append((*r, n, day_ret, mean_ret))
    return res


def _reversion(aligned):
    res = []
    for key, rs in _by_event(aligned).items():
        closes = [r[7] for r in rs]
        lagged = {r[3]: (closes[i - 1] if i >= 1 else None, closes[i - 6] if i >= 6 else None) for i, r in enumerate(rs)}
        win = [r for r in rs if r[3] >= key[2]]
        day, bench = [], []
        for i, r in enumerate(win):
            def ret(o_i, c_i):
                if i == 0:
                    return _div(None if r[c_i] is None or r[o_i] is None else r[c_i] - r[o_i], r[o_i])
                x = _div(r[c_i], win[i - 1][c_i])
                return None if x is None else x - 1
            day.append(ret(4, 7))
            bench.append(ret(16, 17))
            m = [x for x in day if x is not None]
            b = [x for x in bench if x is not None]
            mean_ret = sum(m) / len(m) if m else None
            bench_mean = sum(b) / len(b) if b else None
            if mean_ret is None or bench_mean is None:
                continue
            res.append((*r, *lagged[r[3]], i + 1, day[-1], mean_ret, bench[-1], bench_mean, mean_ret - bench_mean))
    return res


def test_event_features(spark):
    rows = _bars()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = events.event_features(df).collect()
    assert_same_rows(got, _features(rows), digits=9)


def test_momentum_panel_and_annotation(spark):
    rows = _bars()
    feats = events.event_features(spark.createDataFrame(rows, SCHEMA))
    want = _momentum(_features(rows))
    assert_same_rows(panels.momentum_panel(feats).collect(), want, digits=9)
    assert not [r for r in want if r[:3] == KEY_C]
    annotated = panels.annotated_panel(feats)
    assert annotated.count() == len(rows)
    again = panels.annotated_panel(annotated)
    assert again.columns == annotated.columns
    inside = annotated.where("day_n is not null and day_ret is not null and mean_ret is not null").collect()
    assert_same_rows(inside, want, digits=9)


def test_reversion_panel(spark):
    rows = _bars()
    feats = _features(rows)
    rnd = random.Random(3)
    aligned = []
    for i, r in enumerate(feats):
        bo = round(100 * (1 + rnd.uniform(-0.01, 0.01)), 4)
        bc = round(bo * (1 + rnd.uniform(-0.01, 0.01)), 4)
        if i % 11 == 5:
            bo = bc = None  # a missing fund bar
        aligned.append((*r, "FUND", bo, bc, 1000))
    schema = SCHEMA + ", adv double, ret double, volatility double, etf string, bench_open double, bench_close double, bench_volume bigint"
    df = spark.createDataFrame(aligned, schema)
    got = panels.reversion_panel(df).collect()
    want = _reversion(aligned)
    assert len(want) > 20
    assert_same_rows(got, want, digits=9)


def test_announcement_runup(spark):
    rows = _bars()
    feats = _features(rows)
    schema = SCHEMA + ", adv double, ret double, volatility double"
    fdf = spark.createDataFrame(feats, schema)
    index_map = spark.createDataFrame([("S&P 500", "FUND"), ("S&P MidCap 400", "Skip")], "index_name string, etf string")
    fund_days = sorted({r[3] for r in rows})
    rnd = random.Random(11)
    fund = {d: round(100 * (1 + rnd.uniform(-0.05, 0.05)), 4) for d in fund_days[::2]}  # every other day missing
    bench = spark.createDataFrame([("FUND", d, c) for d, c in fund.items()], "etf string, date date, bench_close double")
    got = panels.announcement_runup(fdf, index_map, bench).collect()

    want = []
    for key, rs in _by_event(feats).items():
        base = [r for r in rs if r[7] is not None and r[3] <= key[1]]
        end = [r for r in rs if r[7] is not None and r[3] <= key[2]]
        if not base or not end or end[-1][3] <= base[-1][3]:
            continue
        b, e = base[-1], end[-1]
        stock = e[7] / b[7] - 1
        etf = "FUND" if rs[0][9] == "S&P 500" else None
        fb, fe = fund.get(b[3]), fund.get(e[3])
        bench_ret = fe / fb - 1 if etf and fb and fe else None
        n_days = sum(1 for r in rs if key[1] < r[3] <= key[2])
        want.append((*key, rs[0][9], rs[0][11], b[3], e[3], n_days, stock, etf, bench_ret,
                     None if bench_ret is None else stock - bench_ret))
    assert len(want) == 2  # the same-day event gives no row
    assert_same_rows(got, want, digits=9)
