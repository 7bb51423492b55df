"""Plan checks: no Cartesian product or nested-loop join, no row-at-a-time
Python, and Python only where pages are read."""

from __future__ import annotations

import pytest

from inclusio.plans import queries as q
from inclusio.plans.study import Study
from inclusio.sources import prices

PLANNED = [
    "event_price_ingest", "event_features", "reversion_panel", "momentum_cohort_stats", "cohort_density",
    "momentum_backtest", "reversion_backtest", "cost_sensitivity", "holding_period_grid", "announcement_runup",
    "page_manifest", "announcements_from_pages",
]
READS_PAGES = {"page_manifest"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, tiny_dir, name):
    plan = _plan(getattr(q, name)(spark, tiny_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
    if name not in READS_PAGES:
        # parsed pages are a saved stage, so later plans hold no Python
        assert "ArrowEvalPython" not in plan, name


def test_bar_scan_prunes_columns(spark, tiny_dir):
    plan = _plan(q.event_price_ingest(spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "line_no" not in scan and "stock_splits" not in scan


def test_tasks_merge_a_bounded_number_of_price_lines(spark, tiny_dir, monkeypatch):
    lines = Study(spark, tiny_dir).price_lines
    before = Study(spark, tiny_dir).bars.collect()
    monkeypatch.setattr(prices, "TASK_LINES", lines.count() // 20)
    bars = Study(spark, tiny_dir).bars
    assert bars.rdd.getNumPartitions() >= 20
    assert sorted(bars.collect(), key=str) == sorted(before, key=str)


def test_dates_of_a_price_file_are_read_once_per_line(spark, tiny_dir):
    assert _plan(prices.event_lines(Study(spark, tiny_dir).price_lines)).count("gettimestamp") == 2
