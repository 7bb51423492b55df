"""The study as one lazy plan over the stored tables.

``Study`` wires the operators together for one folder of inputs.  Each
property builds its DataFrame once, so a query that needs, say, both the
event table and the bars reads and parses each input once and Spark can
reuse the shared exchanges.

Tables that several outputs read (parsed pages, features, panels, cohort
statistics) are saved once as Parquet stage tables and read back.  The
saved copy cuts the lineage, so a lost executor costs only the tasks of
the current stage, and with a fixed ``stage_dir`` a rerun after a stop
reads every stage that was completed instead of computing it again.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from inclusio.operators import announcements as ann_ops
from inclusio.operators import cohorts, events, panels, portfolio, rates
from inclusio.sources import pages as page_src
from inclusio.session import computed_once, input_stamp
from inclusio.sources import prices, tables
from inclusio.sources.saved_tables import save_stage


class Study:
    """Inputs and derived tables of the index-addition study.

    The parsed pages, the per-event features, the two panels and the
    cohort statistics feed many outputs, so each is saved once, on first
    use, and read back by every later step.  Without ``stage_dir`` the
    stage tables are checkpoints in the session's shared checkpoint
    folder; with it, Parquet tables in ``<stage_dir>/<stage>``, where a
    later run over the same inputs and ``as_of`` finds and reuses them.
    """

    def __init__(self, spark: SparkSession, base: str, as_of: date | str = events.DEFAULT_AS_OF,
                 stage_dir: str | None = None, kept: set[str] | None = None):
        self.spark = spark
        self.base = base
        self.as_of = as_of
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None
        self.kept = kept

    def stage(self, name: str, build) -> DataFrame:
        """The stage table ``name``, built by ``build()`` unless a completed
        copy exists in ``stage_dir``.  Without ``stage_dir`` the table is
        computed once (held in executor storage while it is written) and
        checkpointed to the shared folder; a checkpoint keeps the table's
        partitioning, so later per-event windows need no new shuffle."""
        if self.stage_dir and (self.kept is None or name in self.kept):
            return save_stage(self.spark, build, f"{self.stage_dir}/{name}", self.made_from)
        return computed_once(build())

    @cached_property
    def made_from(self) -> str:
        """Names the state of the inputs and the as-of date."""
        return f"{input_stamp(self.spark, self.base)} as of {self.as_of}"

    # raw inputs
    @cached_property
    def release_pages(self) -> DataFrame:
        return tables.release_pages(self.spark, self.base)

    @cached_property
    def price_lines(self) -> DataFrame:
        return tables.price_files(self.spark, self.base)

    @cached_property
    def etf_lines(self) -> DataFrame:
        return tables.etf_price_files(self.spark, self.base)

    @cached_property
    def index_map(self) -> DataFrame:
        return tables.index_benchmarks(self.spark, self.base)

    @cached_property
    def configs(self) -> DataFrame:
        return tables.portfolio_configs(self.spark, self.base)

    @cached_property
    def raw_rates(self) -> DataFrame:
        return tables.overnight_rates(self.spark, self.base)

    # pages to announcements
    @cached_property
    def parts(self) -> DataFrame:
        return self.stage(
            "parsed_pages", lambda: page_src.parsed_pages(tables.spread(self.release_pages, "page_id"))
        )

    @cached_property
    def table_rows(self) -> DataFrame:
        return ann_ops.table_rows(self.parts)

    @cached_property
    def announcements(self) -> DataFrame:
        return ann_ops.announcements_from_parts(self.parts)

    @cached_property
    def additions(self) -> DataFrame:
        return ann_ops.additions(self.announcements)

    @cached_property
    def events(self) -> DataFrame:
        return events.first_addition_rows(self.additions)

    @cached_property
    def windows(self) -> DataFrame:
        return events.windows_of(self.events, self.as_of)

    # prices
    @cached_property
    def bars(self) -> DataFrame:
        return prices.event_price_ingest(self.price_lines, prices.merge_partitions(self.price_lines))

    @cached_property
    def fund_bars(self) -> DataFrame:
        return prices.benchmark_bars(self.etf_lines)

    @cached_property
    def rate_series(self) -> DataFrame:
        return rates.rate_series(self.raw_rates)

    # panels
    @cached_property
    def stamped(self) -> DataFrame:
        return events.stamped_bars(self.windows, self.bars)

    @cached_property
    def features(self) -> DataFrame:
        return self.stage("event_features", lambda: events.event_features(self.stamped))

    @cached_property
    def momentum_panel(self) -> DataFrame:
        return self.stage("momentum_panel", lambda: panels.momentum_panel(self.features))

    @cached_property
    def aligned(self) -> DataFrame:
        return panels.benchmark_aligned_bars(self.features, self.index_map, self.fund_bars)

    @cached_property
    def reversion_panel(self) -> DataFrame:
        return self.stage("reversion_panel", lambda: panels.reversion_panel(self.aligned))

    # cohorts
    @cached_property
    def momentum_stats(self) -> DataFrame:
        return self.stage("momentum_stats", lambda: cohorts.momentum_cohort_stats(self.momentum_panel))

    @cached_property
    def reversion_stats(self) -> DataFrame:
        return self.stage("reversion_stats", lambda: cohorts.reversion_cohort_stats(self.reversion_panel))

    def density(self, study: str) -> DataFrame:
        if study == "momentum":
            return cohorts.cohort_density(self.momentum_panel, "momentum", ["mean_ret"])
        if study == "reversion":
            return cohorts.cohort_density(self.reversion_panel, "reversion", ["mean_ret", "excess_ret"])
        raise ValueError(f"unknown study {study!r}")

    # portfolios
    def panel_of(self, study: str) -> DataFrame:
        return self.momentum_panel if study == "momentum" else self.reversion_panel

    def trades(self, runs: DataFrame, studies=portfolio.STUDIES) -> DataFrame:
        """Trade rows of the given runs for the given studies."""
        out = None
        for study in studies:
            part = portfolio.select_trades(self.panel_of(study), runs, study)
            out = part if out is None else out.unionByName(part)
        return out

    def costed(self, runs: DataFrame, studies=portfolio.STUDIES) -> DataFrame:
        return portfolio.with_slippage(portfolio.size_trades(self.trades(runs, studies)))

    def ledgers(self, runs: DataFrame, studies=portfolio.STUDIES, k: int = rates.DEFAULT_TRAILING,
                repeat_per_trade: bool = True) -> DataFrame:
        return portfolio.ledger(self.costed(runs, studies), self.rate_series, k, repeat_per_trade)

    @cached_property
    def runs(self) -> DataFrame:
        return portfolio.runs_from_configs(self.configs)
