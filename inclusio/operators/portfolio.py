"""Trade selection, sizing, costs, daily ledgers and portfolio metrics.

A *run* is one portfolio configuration with its cost parameters.  Runs
are a small configuration table, broadcast into one join with the study
panel, so any number of portfolios is priced in one plan; every later
step is keyed by ``run_id`` and one run never affects another.

The cost formulas follow the study's conventions on purpose:

* slippage is a per-share price move ``alpha * (shares / adv)^beta *
  (p + close) * volatility`` and is not multiplied by shares;
* by default a day's slippage total is charged once per trade that day;
* sizing uses the exit day's volume and average volume, and the capital
  cap applies per exit date;
* "max drawdown" is the worst single day over the mean position, and
  turnover is 1 / N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inclusio.operators.rates import DEFAULT_TRAILING, rate_days
from inclusio.sources.prices import EVENT_KEY

DEFAULT_CAP = 5_000_000.0
DEFAULT_ALPHA = 0.2
DEFAULT_BETA = 0.7
LIQUIDITY_SHARE = 0.01  # at most 1% of average daily volume
COMMISSION_PER_SHARE = 0.01  # paid on entry and on exit
LONG_SPREAD = 0.015  # financing spread over the overnight rate, long
SHORT_SPREAD = 0.01  # borrow spread over the overnight rate, short
DAYS_PER_YEAR = 365
TRADING_DAYS = 252

STUDIES = ("momentum", "reversion")
SIDES = ("long", "short")

RUN_PARAMS = ["cap", "alpha", "beta"]
TRADE_LOG = [
    "config_id", "ticker", "announced", "effective", "date", "open", "close", "volume", "adv", "volatility",
    "index_name", "event_type", "side",
]
LEDGER = [
    "config_id", "date", "position", "proceeds", "gross_pnl", "commission", "slippage", "financing", "net_pnl",
    "cum_net_pnl",
]
METRICS = ["information_ratio", "sharpe_ratio", "max_drawdown", "annualized_return", "margin", "turnover"]
METRICS_SCHEMA = "config_id string, " + ", ".join(f"{m} double" for m in METRICS)


def runs_from_configs(
    configs: DataFrame, cap: float = DEFAULT_CAP, alpha: float = DEFAULT_ALPHA, beta: float = DEFAULT_BETA
) -> DataFrame:
    """Configurations as runs: run_id is the config_id and missing cost
    parameters take the given defaults."""
    runs = configs
    for name, value in (("cap", cap), ("alpha", alpha), ("beta", beta)):
        if name not in runs.columns:
            runs = runs.withColumn(name, F.lit(float(value)))
    if "run_id" not in runs.columns:
        runs = runs.withColumn("run_id", F.col("config_id"))
    return runs


def check_configs(configs: DataFrame) -> None:
    """Raise ValueError when a configuration names an unknown study or side.
    The configuration table is small, so its distinct pairs are fetched."""
    bad = (
        configs.where(~F.coalesce(F.col("study").isin(*STUDIES), F.lit(False))
                      | ~F.coalesce(F.col("side").isin(*SIDES), F.lit(False)))
        .select("config_id", "study", "side").collect()
    )
    if bad:
        raise ValueError(f"configurations with unknown study or side: {[tuple(r) for r in bad]}")


def _guard_side(side):
    return F.when(side.isin(*SIDES), side).otherwise(
        F.raise_error(F.concat(F.lit("unknown side: "), F.coalesce(side, F.lit("null"))))
    )


def select_trades(panel: DataFrame, runs: DataFrame, study: str) -> DataFrame:
    """Trade rows (one per run and kept panel row; the row is the exit day).

    A row is kept when its index is not excluded (a null index is kept),
    its day number equals the run's and its event type equals the run's
    (a null run event type keeps all).  A run may also name the one index
    it keeps in an ``only_index`` column, which excludes every other
    index without listing them (a null index is still kept).  The entry price is the open for
    momentum, the previous close for a reversion long and the close six
    rows earlier for a reversion short.
    """
    only = F.col("only_index") if "only_index" in runs.columns else F.lit(None).cast("string")
    r = runs.where(F.col("study") == study).select(
        "run_id", "config_id", "study", F.col("day_n").alias("_day"), F.col("event_type").alias("_type"),
        "exclude_indices", only.alias("_only"), _guard_side(F.col("side")).alias("side"), *RUN_PARAMS,
    )
    p = panel.select(
        *EVENT_KEY, "date", "open", "close", "volume", "adv", "volatility", "index_name", "sector", "event_type", "day_n",
        *(["prev_close", "prev_close_6"] if study == "reversion" else []),
    )
    if study != "reversion":
        p = p.withColumn("prev_close", F.lit(None).cast("double")).withColumn("prev_close_6", F.lit(None).cast("double"))
    cond = (
        (p["day_n"] == r["_day"])
        & ~F.coalesce(F.array_contains(r["exclude_indices"], p["index_name"]), F.lit(False))
        & (r["_type"].isNull() | (p["event_type"] == r["_type"]))
        & (r["_only"].isNull() | p["index_name"].isNull() | (p["index_name"] == r["_only"]))
    )
    return with_entry(p.join(F.broadcast(r), cond, "inner"), study)


def with_entry(rows: DataFrame, study: str) -> DataFrame:
    """Trades from panel rows that carry their run's columns: adds the entry
    price and the price that slippage starts from."""
    if study == "momentum":
        entry, impact = F.col("open"), F.col("open")
    else:
        entry = F.when(F.col("side") == "short", F.col("prev_close_6")).otherwise(F.col("prev_close"))
        impact = F.col("prev_close")
    return rows.select(
        "run_id", "config_id", "study", *EVENT_KEY, "date", "open", "close", "volume", "adv", "volatility",
        "index_name", "sector", "event_type", "side", "prev_close", "prev_close_6",
        entry.alias("entry"), impact.alias("impact_price"), *RUN_PARAMS,
    )


def size_trades(trades: DataFrame) -> DataFrame:
    """Shares under the liquidity limit, scaled per (run, date) so that the
    day's positions never exceed the run's cap; proceeds, gross result and
    commission of each trade.  Shares stay fractional."""
    raw_shares = F.least(F.col("adv") * F.lit(LIQUIDITY_SHARE), F.col("volume").cast("double"))
    raw = trades.withColumn("_shares", raw_shares).withColumn("_pos", F.col("_shares") * F.col("entry"))
    # One row per run and trading day.  Spark broadcasts this table unless it
    # is large, and then the trades are not shuffled by date.
    totals = raw.groupBy("run_id", "date").agg(F.sum("_pos").alias("_total"))
    scale = F.when(F.col("_total") > F.col("cap"), F.col("cap") / F.col("_total")).otherwise(F.lit(1.0))
    sized = raw.join(totals, ["run_id", "date"], "inner").withColumn("_scale", scale)
    sized = sized.withColumn("shares", F.col("_shares") * F.col("_scale")).withColumn(
        "position", F.col("_pos") * F.col("_scale")
    )
    proceeds = F.col("shares") * F.col("close")
    gross = F.when(F.col("side") == "short", F.col("position") - F.col("proceeds")).otherwise(
        F.col("proceeds") - F.col("position")
    )
    return (
        sized.withColumn("proceeds", proceeds)
        .withColumn("gross_pnl", gross)
        .withColumn("commission", F.lit(2.0) * F.col("shares") * F.lit(COMMISSION_PER_SHARE))
        .drop("_shares", "_pos", "_total", "_scale")
    )


def with_slippage(sized: DataFrame) -> DataFrame:
    """Per-trade slippage; null when an input is null or adv is 0 (a trade
    on an event's first bar has no volatility)."""
    impact = F.col("alpha") * F.pow(F.try_divide(F.col("shares"), F.col("adv")), F.col("beta"))
    slip = impact * (F.col("impact_price") + F.col("close")) * F.col("volatility")
    return sized.withColumn("slippage", slip)


def daily_totals(costed: DataFrame) -> DataFrame:
    """Per (run, date): trade count, the side it is financed as and the sums the ledger
    needs, in one aggregation (partial sums are taken before the shuffle).
    Sums skip null terms and are 0 when every term is null."""
    return costed.groupBy("run_id", "config_id", "date").agg(
        F.count(F.lit(1)).alias("n_trades"),
        # Only reversion shorts borrow stock; momentum is financed as long.
        F.min(F.when(F.col("study") == "momentum", "long").otherwise(F.col("side"))).alias("side"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("position", "proceeds", "gross_pnl", "commission")],
        F.coalesce(F.sum("slippage"), F.lit(0.0)).alias("_slip_sum"),
    )


def _charged_slippage(repeat_per_trade: bool | Column) -> Column:
    repeat = F.lit(repeat_per_trade) if isinstance(repeat_per_trade, bool) else repeat_per_trade
    return F.col("_slip_sum") * F.when(repeat, F.col("n_trades")).otherwise(1)


def daily_slippage(costed: DataFrame, repeat_per_trade: bool = True) -> DataFrame:
    """Per (run, date): trade count and the slippage the ledger charges: the
    day's total, once per trade that day by default, else once."""
    day = daily_totals(costed)
    return day.select("run_id", "config_id", "date", "n_trades", _charged_slippage(repeat_per_trade).alias("slippage"))


def _with_financing(day: DataFrame, rate_series: DataFrame, k: int) -> DataFrame:
    """Add the day's overnight financing to per-(run, date) rows that carry
    side and position.  Long days pay one night at the rate in force plus
    the long spread; short days pay the trailing k rates plus the borrow
    spread; 0 without a rate."""
    # One row per calendar day.
    withr = day.join(F.broadcast(rate_days(rate_series, k)), "date", "left")
    long_cost = (F.col("rate") / 100 + F.lit(LONG_SPREAD)) / DAYS_PER_YEAR * F.col("position")
    short_cost = (F.col("rate_sum") / 100 + F.lit(k * SHORT_SPREAD)) / DAYS_PER_YEAR * F.col("position")
    financing = F.coalesce(F.when(F.col("side") == "short", short_cost).otherwise(long_cost), F.lit(0.0))
    return withr.withColumn("financing", financing).drop("rate_date", "rate", "n_obs", "rate_sum")


def daily_financing(costed: DataFrame, rate_series: DataFrame, k: int = DEFAULT_TRAILING) -> DataFrame:
    """Per (run, date): total position and its overnight financing."""
    day = _with_financing(daily_totals(costed), rate_series, k)
    return day.select("run_id", "config_id", "date", "position", "financing")


def ledger(costed: DataFrame, rate_series: DataFrame, k: int = DEFAULT_TRAILING, repeat_per_trade: bool = True) -> DataFrame:
    """Daily profit-and-loss ledger per run: one row per date with trades.

    One aggregation gives each day's sums, trade count and slippage; the
    financing lookups join calendar-sized rate tables; the running total
    partitions by run, whose ledger has at most one row per trading day.
    """
    return ledger_of_days(daily_totals(costed), rate_series, k, repeat_per_trade)


def for_alphas(day: DataFrame, alphas: list[float]) -> DataFrame:
    """Daily totals of trades costed with alpha 1, once for each of
    ``alphas`` (added as a column, and to the run_id).  Slippage is
    proportional to alpha, so no trade has to be costed again."""
    return (
        day.withColumn("alpha", F.explode(F.array(*map(F.lit, alphas))))
        .withColumn("run_id", F.concat_ws("|", "run_id", "alpha"))
        .withColumn("_slip_sum", F.col("_slip_sum") * F.col("alpha"))
    )


def ledger_of_days(day: DataFrame, rate_series: DataFrame, k: int = DEFAULT_TRAILING,
                   repeat_per_trade: bool | Column = True) -> DataFrame:
    """The ledger (see ``ledger``) from the rows of ``daily_totals``;
    ``repeat_per_trade`` may be a column, to differ between runs."""
    day = _with_financing(day.withColumn("slippage", _charged_slippage(repeat_per_trade)), rate_series, k)
    net = F.col("gross_pnl") - F.col("commission") - F.col("slippage") - F.col("financing")
    run_order = Window.partitionBy("run_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        day.withColumn("net_pnl", net)
        .withColumn("cum_net_pnl", F.sum("net_pnl").over(run_order))
        .select("run_id", "config_id", "date", "position", "proceeds", "gross_pnl", "commission", "slippage",
                "financing", "net_pnl", "cum_net_pnl")
    )


def metrics(ledgers: DataFrame) -> DataFrame:
    """Six return and risk ratios per run from its daily ledger, with its
    number of days and its last cumulative net profit."""
    p, x = F.col("net_pnl"), F.col("position")
    agg = ledgers.groupBy("run_id", "config_id").agg(
        F.avg(p).alias("_mp"), F.stddev_samp(p).alias("_sp"), F.min(p).alias("_minp"), F.sum(p).alias("_sum"),
        F.avg(x).alias("_mx"), F.sum(x).alias("_sx"), F.count(F.lit(1)).alias("_n"),
        F.max_by("cum_net_pnl", "date").alias("_last"),
    )
    ir = F.try_divide(F.col("_mp"), F.col("_sp"))
    return agg.select(
        "run_id", "config_id",
        ir.alias("information_ratio"),
        (F.lit(TRADING_DAYS ** 0.5) * ir).alias("sharpe_ratio"),
        F.try_divide(F.col("_minp"), F.col("_mx")).alias("max_drawdown"),
        F.try_divide(F.col("_sum") * TRADING_DAYS / F.col("_n"), F.col("_sx")).alias("annualized_return"),
        F.try_divide(F.col("_sum"), F.col("_sx")).alias("margin"),
        F.try_divide(F.col("_mx"), F.col("_sx")).alias("turnover"),
        F.col("_n").alias("n_days"),
        F.col("_last").alias("final_cum_net_pnl"),
    )


def equity_curve(ledgers: DataFrame) -> DataFrame:
    """Date-ordered cumulative net profit per configuration."""
    w = Window.partitionBy("config_id").orderBy("date")
    return ledgers.select("config_id", "date", F.row_number().over(w).cast("int").alias("day_pos"), "cum_net_pnl")


def final_results(ledgers: DataFrame) -> DataFrame:
    """Per run: the ledger's ratios, day count and last cumulative net profit."""
    return metrics(ledgers)


def drawdown_episodes(ledgers: DataFrame) -> DataFrame:
    """Unbroken runs of ledger days on which a portfolio's cumulative profit
    lies below its highest so far (at least 0).  ``end_date`` is the first
    ledger day after the run, null if there is none."""
    order = Window.partitionBy("config_id").orderBy("date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    days = ledgers.select(
        "config_id", "date", "cum_net_pnl",
        F.greatest(F.max("cum_net_pnl").over(so_far), F.lit(0.0)).alias("peak"),
        F.lead("date").over(order).alias("next_date"),
    )
    below = F.col("cum_net_pnl") < F.col("peak")
    runs = days.withColumn("run", F.sum(F.when(below, 0).otherwise(1)).over(so_far)).where(below)
    return runs.groupBy("config_id", "run").agg(
        F.min("date").alias("start_date"),
        F.min_by("date", F.struct("cum_net_pnl", "date")).alias("trough_date"),
        F.max_by("next_date", "date").alias("end_date"),
        F.max("peak").alias("peak"),
        (F.max("peak") - F.min("cum_net_pnl")).alias("depth"),
        F.count("*").alias("n_days"),
    ).drop("run")


# --- how a result comes about ------------------------------------------------

CONVENTIONS = ["default", "slippage_once", "slippage_entry", "day1_entry", "average_capital"]


def convention_results(trades: DataFrame, day1_closes: DataFrame, rate_series: DataFrame) -> DataFrame:
    """Results of each portfolio under each accounting convention.

    Every convention changes one thing: ``slippage_once`` charges a day's
    slippage once, not per trade; ``slippage_entry`` starts slippage from the
    entry price; ``day1_entry`` lets reversion trades enter at the event's close
    in ``day1_closes`` (``day1_close`` per event key); ``average_capital`` divides
    the annualised return by the mean position, not the total.  Two of them
    only read the default's ledger days in another way, so trades are priced
    three times in one plan, not five times.
    """
    priced = F.explode(F.array(*map(F.lit, ("default", "slippage_entry", "day1_entry"))))
    at_day1 = (F.col("convention") == "day1_entry") & (F.col("study") == "reversion")
    each = (
        trades.join(day1_closes, EVENT_KEY, "left").withColumn("convention", priced)
        .withColumn("run_id", F.concat_ws("|", "config_id", "convention"))
        .withColumn("impact_price", F.when(F.col("convention") == "slippage_entry", F.col("entry")).otherwise(F.col("impact_price")))
        .withColumn("entry", F.when(at_day1, F.col("day1_close")).otherwise(F.col("entry")))
    )
    read_anew = F.when(F.col("convention") == "default", F.array(*map(F.lit, ("default", "slippage_once", "average_capital"))))
    days = (
        daily_totals(with_slippage(size_trades(each)))
        .withColumn("convention", F.substring_index("run_id", "|", -1))
        .withColumn("convention", F.explode(F.coalesce(read_anew, F.array("convention"))))
        .withColumn("run_id", F.concat_ws("|", "config_id", "convention"))
    )
    once = F.col("convention") == "slippage_once"
    found = metrics(ledger_of_days(days, rate_series, repeat_per_trade=~once)).withColumn("convention", F.substring_index("run_id", "|", -1))
    # The mean position is the total over the number of days.
    base = F.when(F.col("convention") == "average_capital", F.col("n_days")).otherwise(1)
    return found.select("config_id", "convention", "final_cum_net_pnl", "sharpe_ratio", (F.col("annualized_return") * base).alias("annualized_return"))


def pnl_attribution(sized: DataFrame) -> DataFrame:
    """Each portfolio's trades, wins and results by year, index, sector and
    event type, and in total.  Grouping sets give all of them in one pass;
    trades with a null value form a row of their own."""
    dimensions = ["year", "index_name", "sector", "event_type"]
    won = F.when(F.col("side") == "short", F.col("close") < F.col("entry")).otherwise(F.col("close") > F.col("entry"))
    rows = sized.withColumn("year", F.date_format("date", "yyyy")).withColumn("won", won)
    sets = [["config_id"], *(["config_id", d] for d in dimensions)]
    name, value = F.lit("total"), F.lit("all")
    for d in dimensions:
        name = F.when(F.grouping(d) == 0, F.lit(d)).otherwise(name)
        value = F.when(F.grouping(d) == 0, F.col(d)).otherwise(value)
    grouped = rows.groupingSets(sets, "config_id", *dimensions).agg(
        name.alias("dimension"), value.alias("value"), F.count("*").alias("n_trades"), F.count(F.when(F.col("won"), 1)).alias("n_wins"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("position", "gross_pnl", "commission")],
    )
    return grouped.select("config_id", "dimension", "value", "n_trades", "n_wins", "position", "gross_pnl", "commission")


#: Bars before its exit bar on which a trade is held already.
HELD_BEFORE = {"momentum": 0, "long": 1, "short": 6}


def capital_in_use(sized: DataFrame, features: DataFrame, cap: float = DEFAULT_CAP) -> DataFrame:
    """Per portfolio and day: the trades held, their positions at entry value,
    and these over the cap.  A trade is held on its event's own bars from
    entry to exit; trades without a position are left out."""
    longest = max(HELD_BEFORE.values())
    bars = Window.partitionBy(*EVENT_KEY).orderBy("date").rowsBetween(-longest, 0)
    dates = features.select(*EVENT_KEY, "date", F.collect_list("date").over(bars).alias("dates"))
    held = F.when(F.col("study") == "momentum", HELD_BEFORE["momentum"]).when(F.col("side") == "short", HELD_BEFORE["short"]).otherwise(HELD_BEFORE["long"]) + 1
    days = sized.where("position is not null").join(dates, [*EVENT_KEY, "date"]).select(
        "config_id", "position", F.explode(F.slice("dates", -F.least(held, F.size("dates")), held)).alias("date")
    )
    return days.groupBy("config_id", "date").agg(F.count("*").alias("n_open"), F.sum("position").alias("capital")).withColumn("cap_use", F.col("capital") / cap)
