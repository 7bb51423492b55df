"""Named jobs over one folder of stored tables.

Each function takes a SparkSession and the folder holding the Parquet
inputs and returns a DataFrame with a fixed set of columns.  Those whose
tables others use too write them to a folder named by the inputs and
parameters: called again after a stop, they go on where they stopped.
Those that need tables read by several steps run jobs and save these
tables when called; the rest is lazy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inclusio.operators import announcements as ann_ops
from inclusio.operators import cohorts, events, forecasts, panels, portfolio, rates, significance
from inclusio.plans import jobs, refresh
from inclusio.plans.study import Study
from inclusio.session import computed_once, job_dir, run_dir
from inclusio.sources import pages as page_src
from inclusio.sources import prices
from inclusio.sources.prices import EVENT_KEY
from inclusio.sources.saved_tables import save_stage


# --- pages --------------------------------------------------------------

def listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Release links of each stored listing page, in page order."""
    return page_src.listing_links(Study(spark, base).release_pages)


def page_manifest(spark: SparkSession, base: str, start: str = "2020-01-01", end: str = "2024-12-31") -> DataFrame:
    """Release addresses to fetch per year and whether each is stored."""
    return page_src.page_manifest(Study(spark, base).release_pages, start, end)


def duplicate_page_report(spark: SparkSession, base: str) -> DataFrame:
    """Urls stored under more than one page id."""
    return page_src.duplicate_pages(Study(spark, base).release_pages)


def announcement_table_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw header and cell rows of each release page's first table."""
    return Study(spark, base).table_rows


def page_table_headers(spark: SparkSession, base: str) -> DataFrame:
    """Normalised table header of each release page."""
    return ann_ops.table_headers(Study(spark, base).parts)


def page_event_info(spark: SparkSession, base: str) -> DataFrame:
    """Announcement date text, date and event type of each release page."""
    return ann_ops.event_info(Study(spark, base).parts)


def short_table_rows(spark: SparkSession, base: str) -> DataFrame:
    """Table rows whose cell count differs from their header's."""
    return ann_ops.short_rows(Study(spark, base).table_rows)


def announcements_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """Typed index-change announcements from the stored release pages.
    Writes them, the rows that do not fit their header and the pages
    without a table."""
    return jobs.run_announcements(spark, base, job_dir(spark, "announcements", base))


def additions(spark: SparkSession, base: str) -> DataFrame:
    """Announcement rows that add a stock to an index."""
    return Study(spark, base).additions.select(*ann_ops.ANNOUNCEMENT_COLUMNS)


def announcement_dates_parse(spark: SparkSession, base: str) -> DataFrame:
    """How each distinct date text of the release pages parses."""
    return ann_ops.date_text_report(Study(spark, base).parts)


def index_change_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Additions, deletions and tickers per effective date and index."""
    s = Study(spark, base)
    return events.index_change_calendar(s.announcements, s.release_pages)


def notice_days_profile(spark: SparkSession, base: str) -> DataFrame:
    """Notice period between announcement and effective date per index and type."""
    return events.notice_days_profile(Study(spark, base).events)


# --- prices -------------------------------------------------------------

def event_price_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed, deduplicated event bars.  Writes them, the bad file names and
    the files without a required column."""
    return jobs.run_price_ingest(spark, base, job_dir(spark, "event-bars", base))


def price_file_names(spark: SparkSession, base: str) -> DataFrame:
    """Every price file name decoded, or the reason it fails."""
    return prices.price_file_names(Study(spark, base).price_lines)


def required_columns_check(spark: SparkSession, base: str, required: list[str] | None = None) -> DataFrame:
    """Price files lacking a required column."""
    return prices.required_columns_check(Study(spark, base).price_lines, required)


def utc_bar_dates(spark: SparkSession, base: str) -> DataFrame:
    """UTC trade date of each distinct bar time text."""
    s = Study(spark, base)
    return prices.utc_bar_dates(s.price_lines, s.etf_lines)


def benchmark_bars(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark fund bars keyed by fund and date, written per fund."""
    return jobs.run_fund_bars(spark, base, job_dir(spark, "fund-bars", base))


def benchmark_slice(spark: SparkSession, base: str, start: str = "2020-01-01", end: str = "2024-12-31") -> DataFrame:
    """Bars of the mapped benchmark funds over [start, end)."""
    s = Study(spark, base)
    return prices.benchmark_slice(s.fund_bars, s.index_map, start, end)


def rate_series(spark: SparkSession, base: str) -> DataFrame:
    """Typed, date-ordered overnight rate observations."""
    return Study(spark, base).rate_series


def ticker_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Span and count of stored bars per ticker."""
    return prices.ticker_coverage(Study(spark, base).bars)


# --- events and panels --------------------------------------------------

def event_windows(spark: SparkSession, base: str, as_of: date | str = events.DEFAULT_AS_OF) -> DataFrame:
    """Price history range of each addition event."""
    return Study(spark, base, as_of).windows.select(*EVENT_KEY, "start", "end")


def event_bars(spark: SparkSession, base: str, as_of: date | str = events.DEFAULT_AS_OF) -> DataFrame:
    """Bars of each addition event inside its range."""
    s = Study(spark, base, as_of)
    return events.event_bars(s.windows, s.bars)


def event_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Event bars stamped with the first announcement row's metadata."""
    return Study(spark, base).stamped


def event_features(spark: SparkSession, base: str) -> DataFrame:
    """Rolling volume, daily return and rolling volatility per event."""
    return Study(spark, base).features


def momentum_panel(spark: SparkSession, base: str) -> DataFrame:
    """Momentum returns in event time."""
    return Study(spark, base).momentum_panel


def annotated_panel(spark: SparkSession, base: str) -> DataFrame:
    """Full event series with the momentum columns, null outside the window."""
    return panels.annotated_panel(Study(spark, base).features)


def benchmark_aligned_bars(spark: SparkSession, base: str) -> DataFrame:
    """Event bars paired with their benchmark fund bars."""
    return Study(spark, base).aligned


def reversion_panel(spark: SparkSession, base: str) -> DataFrame:
    """Reversion returns against the benchmark in event time."""
    return Study(spark, base).reversion_panel


def announcement_runup(spark: SparkSession, base: str) -> DataFrame:
    """Stock, benchmark and excess return of each addition event from the
    announcement to the effective date."""
    s = Study(spark, base)
    return panels.announcement_runup(s.features, s.index_map, s.fund_bars)


def benchmark_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Trading dates that event bars have but the mapped fund lacks."""
    s = Study(spark, base)
    return panels.benchmark_coverage_gaps(s.features, s.index_map, s.fund_bars)


def unmatched_events(spark: SparkSession, base: str) -> DataFrame:
    """Event keys with prices but no addition, or the reverse."""
    s = Study(spark, base)
    return events.unmatched_events(s.events, s.price_lines)


def price_file_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Log of unusable price files and additions without prices, also written."""
    return jobs.run_price_rejects(spark, base, job_dir(spark, "price-rejects", base))


# --- cohorts ------------------------------------------------------------

def momentum_cohort_stats(spark: SparkSession, base: str) -> DataFrame:
    """Momentum mean-return statistics per cohort."""
    return Study(spark, base).momentum_stats


def momentum_study(spark: SparkSession, base: str, as_of: date | str = events.DEFAULT_AS_OF) -> DataFrame:
    """The whole momentum study from stored inputs to cohort statistics,
    writing its tables on the way."""
    return jobs.run_momentum_study(spark, base, job_dir(spark, "momentum-study", base, as_of), as_of)


def study_refresh(spark: SparkSession, base: str, cutoff: date | str = "2024-01-01", buckets: int = 16) -> DataFrame:
    """Cohorts before and after a momentum study of the pages fetched before
    ``cutoff`` is brought up to date with all pages and prices."""
    s, out = Study(spark, base), job_dir(spark, "refreshed-study", base, cutoff, buckets)
    # Both states of the study have the same prices.
    digests = computed_once(refresh.price_digests(s.price_lines))
    early = s.release_pages.where(F.col("fetched_at") < F.lit(f"{cutoff} 00:00:00+00:00").cast("timestamp"))

    def first_study() -> DataFrame:
        return refresh.refresh_momentum_study(spark, early, s.price_lines, f"{out}/study", cutoff, buckets, digests)

    before = save_stage(spark, first_study, f"{out}/before", s.made_from)
    after = refresh.refresh_momentum_study(spark, s.release_pages, s.price_lines, f"{out}/study", s.as_of, buckets, digests)
    return refresh.changed_cohorts(before, after)


def cohort_stats_approx(spark: SparkSession, base: str) -> DataFrame:
    """Momentum cohort statistics with sketch percentiles."""
    return cohorts.cohort_stats_approx(Study(spark, base).momentum_panel)


def reversion_cohort_stats(spark: SparkSession, base: str) -> DataFrame:
    """Reversion raw and excess mean-return statistics per cohort."""
    return Study(spark, base).reversion_stats


def reversion_study(spark: SparkSession, base: str, as_of: date | str = events.DEFAULT_AS_OF,
                    min_count: int = 50) -> DataFrame:
    """The whole reversion study from stored inputs to cohort statistics,
    writing its tables on the way."""
    out = job_dir(spark, "reversion-study", base, as_of, min_count)
    return jobs.run_reversion_study(spark, base, out, as_of, min_count)


def cohort_density(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density curves of both studies' cohorts."""
    s = Study(spark, base)
    return s.density("momentum").unionByName(s.density("reversion"))


def day1_candidates(spark: SparkSession, base: str, day: int = 1) -> DataFrame:
    """Reversion cohorts screened on their excess mean at ``day`` (both signs)."""
    stats = Study(spark, base).reversion_stats
    return cohorts.day1_candidates(stats, day, "negative").unionByName(cohorts.day1_candidates(stats, day, "positive"))


def reversion_candidates(spark: SparkSession, base: str, min_count: int = 50) -> DataFrame:
    """Confirmed long and short reversion cohorts, each side written as a table."""
    return jobs.run_candidates(spark, base, job_dir(spark, "candidates", base, min_count), min_count)


# --- portfolios ---------------------------------------------------------

def momentum_trade_log(spark: SparkSession, base: str) -> DataFrame:
    """Momentum trades of each momentum configuration, written as one log each."""
    return jobs.run_trade_logs(spark, base, job_dir(spark, "momentum-trades", base), "momentum")


def reversion_trade_log(spark: SparkSession, base: str) -> DataFrame:
    """Reversion trades of each reversion configuration, written as one log each."""
    return jobs.run_trade_logs(spark, base, job_dir(spark, "reversion-trades", base), "reversion")


def sized_trades(spark: SparkSession, base: str) -> DataFrame:
    """Each trade sized under the liquidity limit and daily cap."""
    s = Study(spark, base)
    return portfolio.size_trades(s.trades(s.runs)).select(
        "config_id", *EVENT_KEY, "date", "entry", "shares", "position", "proceeds", "gross_pnl", "commission"
    )


def trade_slippage(spark: SparkSession, base: str) -> DataFrame:
    """Market-impact slippage of each trade."""
    s = Study(spark, base)
    return s.costed(s.runs).select("config_id", *EVENT_KEY, "date", "slippage")


def daily_slippage(spark: SparkSession, base: str, repeat_per_trade: bool = True) -> DataFrame:
    """Slippage each portfolio day is charged."""
    s = Study(spark, base)
    return portfolio.daily_slippage(s.costed(s.runs), repeat_per_trade).select("config_id", "date", "n_trades", "slippage")


def _trade_dates(s: Study) -> DataFrame:
    return portfolio.size_trades(s.trades(s.runs)).select("date").distinct()


def asof_rate(spark: SparkSession, base: str) -> DataFrame:
    """Overnight rate in force on each trade date."""
    s = Study(spark, base)
    return rates.asof_rate(_trade_dates(s), s.rate_series)


def trailing_rate_sum(spark: SparkSession, base: str, k: int = rates.DEFAULT_TRAILING) -> DataFrame:
    """Sum of the last ``k`` rate observations up to each trade date."""
    s = Study(spark, base)
    return rates.trailing_rate_sum(_trade_dates(s), s.rate_series, k)


def daily_financing(spark: SparkSession, base: str, k: int = rates.DEFAULT_TRAILING) -> DataFrame:
    """Overnight financing of each portfolio day."""
    s = Study(spark, base)
    return portfolio.daily_financing(s.costed(s.runs), s.rate_series, k).select(
        "config_id", "date", "position", "financing"
    )


def momentum_backtest(spark: SparkSession, base: str, **options) -> DataFrame:
    """Daily ledgers of the momentum portfolios, written as one each.
    ``options`` (as_of, cap, alpha, beta, k, repeat_per_trade) are those of
    :func:`jobs.run_ledgers`."""
    out = job_dir(spark, "momentum-ledgers", base, sorted(options.items()))
    return jobs.run_ledgers(spark, base, out, ["momentum"], **options)


def reversion_backtest(spark: SparkSession, base: str, **options) -> DataFrame:
    """Daily ledgers of the reversion portfolios, written as one each, with
    the options of :func:`momentum_backtest`."""
    out = job_dir(spark, "reversion-ledgers", base, sorted(options.items()))
    return jobs.run_ledgers(spark, base, out, ["reversion"], **options)


def portfolio_metrics(spark: SparkSession, base: str, **options) -> DataFrame:
    """Six ratios per portfolio, written as one row each, with the options of
    :func:`momentum_backtest`."""
    return jobs.run_metrics(spark, base, job_dir(spark, "metrics", base, sorted(options.items())), **options)


def config_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Trade logs, ledgers and metrics of every configured portfolio,
    validated up front and written per configuration; returns the metrics."""
    return jobs.run_portfolios(spark, base, job_dir(spark, "config-sweep", base))


class SweepStopped(Exception):
    """Ends a sweep between two groups of configurations."""


def portfolio_run_resume(spark: SparkSession, base: str) -> DataFrame:
    """Metrics of a sweep that was stopped by an error once a first portfolio
    with trades was finished, and was then started again on the same folder;
    ``reused`` marks the portfolios that the second start took over."""
    out = run_dir(spark, "resumed-sweep")
    finished: list[str] = []

    def stop(group: list[str]) -> None:
        finished.extend(group)
        if spark.read.schema(jobs.SWEEP_METRICS).parquet(f"{out}/metrics").limit(1).count():
            raise SweepStopped

    try:
        jobs.run_portfolios(spark, base, out, group_size=1, after_group=stop)
    except SweepStopped:
        pass
    return jobs.run_portfolios(spark, base, out).withColumn("reused", F.col("config_id").isin(finished))


def equity_curve(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative net profit series per portfolio."""
    s = Study(spark, base)
    return portfolio.equity_curve(s.ledgers(s.runs))


# Grid of the cost study.
SENSITIVITY_CAPS = [1_000_000.0, 5_000_000.0, 20_000_000.0]
SENSITIVITY_ALPHAS = [0.1, 0.2, 0.4]
SENSITIVITY_BETAS = [0.5, 0.7, 1.0]


def cost_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Final profit, Sharpe ratio and margin of each portfolio under each
    combination of capital cap and slippage parameters."""
    s = Study(spark, base)
    grid = F.array(*[
        F.struct(F.lit(c).alias("cap"), F.lit(b).alias("beta")) for c in SENSITIVITY_CAPS for b in SENSITIVITY_BETAS
    ])
    runs = (
        s.configs.select("*", F.explode(grid).alias("_p"))
        .select(*s.configs.columns, "_p.cap", F.lit(1.0).alias("alpha"), "_p.beta")
        .withColumn("run_id", F.format_string("%s|%s|%s", "config_id", "cap", "beta"))
    )
    days = portfolio.for_alphas(portfolio.daily_totals(s.costed(runs)), SENSITIVITY_ALPHAS)
    res = portfolio.final_results(portfolio.ledger_of_days(days, s.rate_series))
    alphas = F.explode(F.array(*map(F.lit, SENSITIVITY_ALPHAS)))
    keys = runs.select("run_id", "cap", alphas.alias("alpha"), "beta").withColumn("run_id", F.concat_ws("|", "run_id", "alpha"))
    return res.join(F.broadcast(keys), "run_id", "inner").select(
        "config_id", "cap", "alpha", "beta", "final_cum_net_pnl", "sharpe_ratio", "margin"
    )


GRID_DAYS = list(range(1, 12))
GRID_TYPES = ["Index Review", "Corporate Action"]
GRID_SIDES = [("momentum", "long"), ("reversion", "long"), ("reversion", "short")]


def holding_period_grid(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio results for every single-index cohort, side and event day.

    Each grid point is a run that keeps one index, which excludes every
    other index found in the study's panel; the grid is a small generated
    run table priced in the same plan as configured portfolios.
    """
    s = Study(spark, base)
    run_tables = []
    for study in ("momentum", "reversion"):
        found = s.panel_of(study).where(F.col("index_name").isNotNull()).select("index_name").distinct()
        sides = [side for st, side in GRID_SIDES if st == study]
        points = F.array(*[
            F.struct(F.lit(side).alias("side"), F.lit(t).alias("event_type"), F.lit(d).alias("day_n"))
            for side in sides for t in GRID_TYPES for d in GRID_DAYS
        ])
        runs = found.select(
            F.lit(study).alias("study"), "index_name", F.col("index_name").alias("only_index"),
            F.array().cast("array<string>").alias("exclude_indices"), F.explode(points).alias("_p"),
        ).select("study", "index_name", "only_index", "exclude_indices", "_p.side", "_p.event_type", "_p.day_n")
        run_tables.append(runs)
    runs = run_tables[0].unionByName(run_tables[1])
    runs = runs.withColumn(
        "config_id", F.format_string("%s|%s|%s|%s|%d", "study", "index_name", "event_type", "side", "day_n")
    )
    runs = portfolio.runs_from_configs(runs)
    res = portfolio.final_results(s.ledgers(runs))
    keys = runs.select("run_id", "study", "index_name", "event_type", "side", "day_n")
    # The run table has one row per index, grid day, type and side.
    return res.join(F.broadcast(keys), "run_id", "inner").select(
        "study", "index_name", "event_type", "side", "day_n", "n_days", "final_cum_net_pnl",
        "information_ratio", "sharpe_ratio", "margin",
    )


# --- audits and reports ---------------------------------------------------

def pages_without_table(spark: SparkSession, base: str) -> DataFrame:
    """Release pages that hold no table at all; the announcement run writes
    this report beside its table."""
    out = job_dir(spark, "announcements", base)
    jobs.run_announcements(spark, base, out)
    return spark.read.parquet(f"{out}/pages_without_table")


def addition_date_faults(spark: SparkSession, base: str) -> DataFrame:
    """Additions with a date that cannot be read, which a strict load refuses."""
    return ann_ops.date_faults(Study(spark, base).parts)


def event_bar_table(spark: SparkSession, base: str) -> DataFrame:
    """The event bar table as the ingest run stores it, with each row's file."""
    bars = jobs.run_price_ingest(spark, base, job_dir(spark, "event-bars", base))
    return bars.withColumn("stored_in", F.element_at(F.split(F.input_file_name(), "/"), -1))


def price_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a ticker's overlapping event files disagree."""
    return prices.price_conflicts(Study(spark, base).bars)


def drawdown_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each portfolio's losing stretches from peak to recovery."""
    s = Study(spark, base)
    return portfolio.drawdown_episodes(s.ledgers(s.runs))


# --- what lies behind the results -----------------------------------------

def abnormal_return_study(spark: SparkSession, base: str) -> DataFrame:
    """How added stocks move after the announcement beyond what their
    benchmark fund explains."""
    return panels.abnormal_return_study(Study(spark, base).aligned)


def convention_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Each portfolio's result under each accounting convention."""
    s = Study(spark, base)
    return portfolio.convention_results(s.trades(s.runs), panels.day1_closes(s.features), s.rate_series)


def pnl_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each portfolio's trading result by year, index, sector and event type."""
    s = Study(spark, base)
    return portfolio.pnl_attribution(portfolio.size_trades(s.trades(s.runs)))


def capital_in_use(spark: SparkSession, base: str) -> DataFrame:
    """Capital that each portfolio ties up per day when holdings overlap."""
    s = Study(spark, base)
    return portfolio.capital_in_use(portfolio.size_trades(s.trades(s.runs)), s.features)


def walk_forward_selection(spark: SparkSession, base: str, min_count: int = 50) -> DataFrame:
    """Results of reversion cohorts traded in the year after they were picked
    from all earlier years' data, each as a portfolio of its own."""
    s = Study(spark, base)
    stats = cohorts.means_before_each_year(s.reversion_panel)
    picked = cohorts.reversion_candidates(stats, min_count, within=["year"])
    # Few rows, read by the trades and by the result.
    picked = picked.withColumn("config_id", F.concat_ws("|", "year", *cohorts.COHORT, "side")).checkpoint()
    runs = portfolio.runs_from_configs(picked).select("run_id", "config_id", "year", *cohorts.COHORT, "side", *portfolio.RUN_PARAMS)
    rows = s.reversion_panel.withColumn("year", F.year("date")).join(runs, ["year", *cohorts.COHORT])
    trades = portfolio.with_entry(rows.withColumn("study", F.lit("reversion")), "reversion")
    days = portfolio.daily_totals(portfolio.with_slippage(portfolio.size_trades(trades))).checkpoint()
    n_trades = days.groupBy("config_id").agg(F.sum("n_trades").alias("n_trades"))
    results = portfolio.metrics(portfolio.ledger_of_days(days, s.rate_series))
    return picked.join(results, "config_id").join(n_trades, "config_id").select(
        "year", *cohorts.COHORT, "side", F.col("count").alias("train_count"), F.col("mean").alias("train_mean"),
        "n_trades", "final_cum_net_pnl", "sharpe_ratio",
    )


def event_attrition(spark: SparkSession, base: str) -> DataFrame:
    """Every announced addition, and what kept it out of each study."""
    s = Study(spark, base)
    return events.attrition(s.additions, s.events, s.features, s.index_map, s.momentum_panel, s.reversion_panel)


def membership_history(spark: SparkSession, base: str) -> DataFrame:
    """Which stock belonged to which index, and when."""
    return events.membership_history(Study(spark, base).announcements)


def volume_surge_study(spark: SparkSession, base: str) -> DataFrame:
    """How far volume rises around the day a stock enters its index."""
    return events.volume_surge_study(Study(spark, base).features)


def cohort_significance(spark: SparkSession, base: str) -> DataFrame:
    """Which cohorts' mean returns stand out from chance, per study."""
    s = Study(spark, base)
    momentum = significance.cohort_significance(s.momentum_panel, "momentum", "mean_ret")
    return momentum.unionByName(significance.cohort_significance(s.reversion_panel, "reversion", "excess_ret"))


def portfolio_confidence(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """How far each portfolio's profit and Sharpe ratio could be luck."""
    s = Study(spark, base)
    return significance.portfolio_confidence(s.ledgers(s.runs), seed)


def day1_return_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each addition's first-day return as a model of earlier years foresees it."""
    s = Study(spark, base)
    return forecasts.forecasts_by_year(forecasts.day1_returns(s.momentum_panel, s.features).checkpoint())
