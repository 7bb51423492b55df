"""Runs that write their tables: announcement and price ingestion, the two
studies and the portfolio sweep.

Each run writes under an output folder it is given.  Every table is
written whole by Spark's Parquet writer, which leaves a ``_SUCCESS``
marker last; a run started again on the same folder reads the tables
that are complete and computes only the rest, so a stop (or a lost
driver) costs at most the table that was being written.  Intermediate
tables that are not outputs (parsed pages, features) are checkpoints,
needed again only when a later output is not yet complete.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inclusio.operators import announcements as ann_ops
from inclusio.operators import cohorts, events, portfolio, rates
from inclusio.plans.study import Study
from inclusio.session import is_complete, path_exists
from inclusio.sources import prices, tables
from inclusio.sources.prices import EVENT_KEY
from inclusio.sources.saved_tables import save_stage

TRADE_LOG_COLUMNS = [*portfolio.TRADE_LOG, "prev_close", "prev_close_6"]
SWEEP_METRICS = f"{portfolio.METRICS_SCHEMA}, state string"


def _table(s: Study, out_dir: str, name: str, build, parameters: str = "") -> DataFrame:
    return save_stage(s.spark, build, f"{out_dir.rstrip('/')}/{name}", s.made_from + parameters)


def _per_value(s: Study, out_dir: str, name: str, table: DataFrame, column: str, parameters: str = "") -> DataFrame:
    """``table`` written with one dataset per value of ``column``, read back."""
    return save_stage(s.spark, lambda: table, f"{out_dir.rstrip('/')}/{name}", s.made_from + parameters, column)


def run_announcements(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the announcements table, the quarantined short table rows and
    the report of pages without a table; return the announcements."""
    s = Study(spark, base, stage_dir=out_dir)
    _table(s, out_dir, "short_table_rows", lambda: ann_ops.short_rows(s.table_rows))
    _table(s, out_dir, "pages_without_table",
           lambda: ann_ops.pages_without_table(s.parts))
    return _table(s, out_dir, "announcements", lambda: s.announcements.select(*ann_ops.ANNOUNCEMENT_COLUMNS))


def run_price_ingest(spark: SparkSession, base: str, out_dir: str, files: int | None = None) -> DataFrame:
    """Write the event bar table, the log of unusable file names and the
    report of files missing a required column; return the bar table.

    Bars are hash-partitioned by event key into ``files`` files (default:
    the session's shuffle partitions) and sorted by key and date inside
    each, so one event's bars sit in one file in date order and a reader
    that windows by event needs no sort of its own."""
    s, lines = Study(spark, base), tables.price_files(spark, base)
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _table(s, out_dir, "bad_file_names",
           lambda: prices.price_file_names(lines).where(~F.col("valid")).select("file_name", "reason"))
    _table(s, out_dir, "files_missing_columns", lambda: prices.required_columns_check(lines))
    return _table(
        s, out_dir, "event_bars",
        lambda: prices.event_price_ingest(lines, n).sortWithinPartitions(*EVENT_KEY, "date"),
        f" in {n} files",
    )


def run_price_rejects(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write and return the log of unusable price files and of additions
    without prices."""
    s = Study(spark, base)
    return _table(s, out_dir, "price_file_rejects", lambda: events.price_file_rejects(s.price_lines, s.events))


def run_fund_bars(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the benchmark bars, one dataset per fund, and return them."""
    s = Study(spark, base)
    return _per_value(s, out_dir, "fund_bars", s.fund_bars, "etf")


def run_momentum_study(spark: SparkSession, base: str, out_dir: str,
                       as_of: date | str = events.DEFAULT_AS_OF) -> DataFrame:
    """The momentum study from stored pages and price files.  Writes the
    announcements, the reject log, the panel, the cohort statistics and
    the cohort density curves; returns the statistics."""
    s = Study(spark, base, as_of, stage_dir=out_dir, kept={"momentum_panel", "momentum_stats"})
    _table(s, out_dir, "announcements", lambda: s.announcements.select(*ann_ops.ANNOUNCEMENT_COLUMNS))
    _table(s, out_dir, "price_file_rejects", lambda: events.price_file_rejects(s.price_lines, s.events))
    s.momentum_panel  # written as a stage table on first use
    _table(s, out_dir, "momentum_density", lambda: s.density("momentum"))
    return s.momentum_stats


def run_reversion_study(spark: SparkSession, base: str, out_dir: str,
                        as_of: date | str = events.DEFAULT_AS_OF, min_count: int = 50) -> DataFrame:
    """The reversion study from stored pages, price files and fund bars.
    Writes the panel, the two-measure cohort statistics, their density
    curves and the long and short candidate cohorts; returns the
    statistics."""
    s = Study(spark, base, as_of, stage_dir=out_dir, kept={"reversion_panel", "reversion_stats"})
    s.reversion_panel  # written as a stage table on first use
    stats = s.reversion_stats
    _table(s, out_dir, "reversion_density", lambda: s.density("reversion"))
    _candidates(s, out_dir, min_count)
    return stats


def _candidates(s: Study, out_dir: str, min_count: int) -> DataFrame:
    found = cohorts.reversion_candidates(s.reversion_stats, min_count)
    long, short = (
        _table(s, out_dir, f"{side}_candidates", lambda: found.where(F.col("side") == side), f" from {min_count}")
        for side in ("long", "short")
    )
    return long.unionByName(short)


def run_candidates(spark: SparkSession, base: str, out_dir: str, min_count: int = 50) -> DataFrame:
    """Write the long and the short reversion candidates; return both."""
    return _candidates(Study(spark, base, stage_dir=out_dir, kept={"reversion_stats"}), out_dir, min_count)


def run_trade_logs(spark: SparkSession, base: str, out_dir: str, study: str,
                   as_of: date | str = events.DEFAULT_AS_OF) -> DataFrame:
    """Write one trade log per configuration of ``study``; return them all."""
    s = Study(spark, base, as_of, stage_dir=out_dir, kept={f"{study}_panel"})
    columns = portfolio.TRADE_LOG if study == "momentum" else TRADE_LOG_COLUMNS
    return _per_value(s, out_dir, "trade_logs", s.trades(s.runs, [study]).select(*columns), "config_id")


def run_ledgers(spark: SparkSession, base: str, out_dir: str, studies=portfolio.STUDIES,
                as_of: date | str = events.DEFAULT_AS_OF, cap: float = portfolio.DEFAULT_CAP,
                alpha: float = portfolio.DEFAULT_ALPHA, beta: float = portfolio.DEFAULT_BETA,
                k: int = rates.DEFAULT_TRAILING, repeat_per_trade: bool = True) -> DataFrame:
    """Write one daily ledger per configuration of ``studies``; return them all."""
    s = Study(spark, base, as_of, stage_dir=out_dir, kept={f"{study}_panel" for study in studies})
    ledgers = s.ledgers(portfolio.runs_from_configs(s.configs, cap, alpha, beta), studies, k, repeat_per_trade)
    parameters = f" with {cap} {alpha} {beta} {k} {repeat_per_trade} for {sorted(studies)}"
    return _per_value(s, out_dir, "ledgers", ledgers.select(*portfolio.LEDGER), "config_id", parameters)


def run_metrics(spark: SparkSession, base: str, out_dir: str, **options) -> DataFrame:
    """Write the ledgers and one metrics row per configuration; return the metrics."""
    s, ledgers = Study(spark, base), run_ledgers(spark, base, out_dir, **options)
    metrics = portfolio.metrics(ledgers.withColumn("run_id", F.col("config_id"))).select("config_id", *portfolio.METRICS)
    return _per_value(s, out_dir, "metrics", metrics, "config_id", f" with {sorted(options.items())}")


def sweep_study(spark: SparkSession, base: str, out_dir: str, as_of: date | str = events.DEFAULT_AS_OF) -> Study:
    """The study whose panels a portfolio run keeps in its output folder."""
    return Study(spark, base, as_of, stage_dir=f"{out_dir.rstrip('/')}/stages", kept={"momentum_panel", "reversion_panel"})


def run_portfolios(spark: SparkSession, base: str, out_dir: str, configs: DataFrame | None = None,
                   as_of: date | str = events.DEFAULT_AS_OF, group_size: int = 4, after_group=None) -> DataFrame:
    """Trade logs, daily ledgers and metrics of every configuration.

    Configurations are validated first and priced ``group_size`` at a time.
    The three tables are written partitioned by config_id; then the group's
    config_ids are appended to ``finished``, and ``after_group``, if given, is
    called with them.  A later run on the same folder prices only the groups
    that a stopped run did not finish.

    Each row's ``state`` names the configuration and inputs that it comes from.
    An edited configuration is priced again; if it has no trades any more, its
    old rows stay in the folder under their old state, but are never returned.
    Returns the metrics of all ``configs``.
    """
    out_dir = out_dir.rstrip("/")
    s = sweep_study(spark, base, out_dir, as_of)
    configs = configs if configs is not None else s.configs
    portfolio.check_configs(configs)
    state = F.sha2(F.concat(F.to_json(F.struct(*sorted(configs.columns))), F.lit(s.made_from)), 256)
    configs = configs.withColumn("state", state)
    finished = f"{out_dir}/finished"
    pending = configs
    if is_complete(spark, finished):
        pending = configs.join(spark.read.schema("config_id string, state string").parquet(finished), ["config_id", "state"], "left_anti")
    # The configuration table is small: its ids are listed here.
    ids = sorted(r.config_id for r in pending.select("config_id").distinct().collect())
    for i in range(0, len(ids), group_size):
        group = configs.where(F.col("config_id").isin(ids[i : i + group_size]))
        _price_group(s, out_dir, group)
        group.select("config_id", "state").write.mode("append").parquet(finished)
        if after_group:
            after_group(ids[i : i + group_size])
    if not path_exists(spark, f"{out_dir}/metrics"):  # no configurations
        return spark.createDataFrame([], portfolio.METRICS_SCHEMA)
    # The schema keeps ids such as 001 as texts.
    metrics = spark.read.schema(SWEEP_METRICS).parquet(f"{out_dir}/metrics")
    return metrics.join(F.broadcast(configs.select("config_id", "state")), ["config_id", "state"], "left_semi").select("config_id", *portfolio.METRICS)


def _price_group(s: Study, out_dir: str, configs: DataFrame) -> None:
    states = F.broadcast(configs.select("config_id", "state"))

    def write(name: str, table: DataFrame) -> DataFrame:
        table = table.join(states, "config_id")
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("config_id").parquet(f"{out_dir}/{name}"))
        return s.spark.read.schema(table.schema).parquet(f"{out_dir}/{name}").join(states, ["config_id", "state"], "left_semi")

    runs = portfolio.runs_from_configs(configs.drop("state"))
    write("trade_logs", s.costed(runs).select(*TRADE_LOG_COLUMNS))
    ledgers = write("ledgers", s.ledgers(runs).select(*portfolio.LEDGER))
    write("metrics", portfolio.metrics(ledgers.withColumn("run_id", F.col("config_id"))).select("config_id", *portfolio.METRICS))
