"""Named jobs write their tables, find them again, and follow their parameters."""

from __future__ import annotations

import glob
import os

from inclusio.operators import portfolio
from inclusio.plans import queries
from inclusio.plans.study import Study
from inclusio.session import shared_dir

from same_rows import assert_same_rows


def _written(spark, pattern):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{shared_dir(spark)}/{pattern}/_SUCCESS")}


def test_trade_logs_and_ledgers_are_written_per_configuration(spark, tiny_dir):
    s = Study(spark, tiny_dir)
    want = s.trades(s.runs, ["momentum"]).select(*portfolio.TRADE_LOG)
    logs = queries.momentum_trade_log(spark, tiny_dir)
    assert logs.columns == want.columns
    assert_same_rows(logs.collect(), want.collect())
    folders = glob.glob(f"{shared_dir(spark)}/momentum-trades-*/trade_logs/config_id=*")
    assert len(folders) == want.select("config_id").distinct().count()


def test_second_call_goes_on_where_the_first_stopped(spark, tiny_dir):
    first = queries.momentum_backtest(spark, tiny_dir).collect()
    before = _written(spark, "momentum-ledgers-*/*")
    assert before
    assert_same_rows(queries.momentum_backtest(spark, tiny_dir).collect(), first)
    assert _written(spark, "momentum-ledgers-*/*") == before


def test_parameters_change_the_ledgers(spark, tiny_dir):
    plain = queries.momentum_backtest(spark, tiny_dir)
    dearer = queries.momentum_backtest(spark, tiny_dir, alpha=0.4)
    both = plain.join(dearer.select("config_id", "date", dearer.slippage.alias("dearer")), ["config_id", "date"])
    assert both.where("slippage > 0").count() > 0
    assert both.where("abs(dearer - 2 * slippage) > 1e-6 * dearer").count() == 0


def test_resumed_sweep_equals_an_uninterrupted_one(spark, tiny_dir):
    resumed = queries.portfolio_run_resume(spark, tiny_dir)
    assert_same_rows(resumed.drop("reused").collect(), queries.portfolio_metrics(spark, tiny_dir).collect())
    assert {r.reused for r in resumed.select("reused").collect()} == {True, False}


def test_candidates_are_written_by_side(spark, tiny_dir):
    found = queries.reversion_candidates(spark, tiny_dir, min_count=1)
    assert {r.side for r in found.select("side").distinct().collect()} <= {"long", "short"}
    assert _written(spark, "candidates-*/long_candidates") and _written(spark, "candidates-*/short_candidates")
