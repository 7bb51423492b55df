"""Keep a finished momentum study up to date as pages and prices arrive.

The study's folder holds, besides its panel and statistics, what they were
computed from: the additions of each page, and per event its price range,
index, type and a digest of its price lines.  A refresh compares these with
the inputs and computes again only what differs:

    changed pages -> changed events -> their panel rows -> their cohorts

The event table is updated last.  A refresh that stops before that finds the
same changes again when it is repeated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inclusio.functions.dates import decode_price_file_name
from inclusio.operators import announcements as ann_ops
from inclusio.operators import cohorts, events, panels
from inclusio.session import computed_once, shared_dir
from inclusio.sources import prices
from inclusio.sources.pages import parsed_pages
from inclusio.sources.prices import BAR_VALUES, EVENT_KEY
from inclusio.sources.saved_tables import KeyedTable

_KEY = "ticker string, announced date, effective date"
_META = "index_name string, sector string, event_type string"
ADDITIONS = f"page_id long, digest long, additions array<struct<row_pos: int, ticker: string, announced: date, effective: date, index_name: string, sector: string, event_type: string>>"
EVENTS = f"{_KEY}, start date, end date, {_META}, prices decimal(38,0), n_days int"
PANEL = f"{_KEY}, date date, open double, high double, low double, close double, volume long, {_META}, adv double, ret double, volatility double, day_n int, day_ret double, mean_ret double"
STATS = ", ".join(["day_n int", "index_name string", "event_type string", "count long", *(f"{n} double" for n in cohorts.STAT_NAMES if n != "count")])


def _differing(old: DataFrame, new: DataFrame, keys: list[str], values: list[str], *kept: str) -> DataFrame:
    """Keys whose ``values`` differ between two tables, or that only one of
    them has, with the old table's ``kept`` columns."""
    was = old.select(*keys, F.struct(*values).alias("was"), *kept)
    now = new.select(*keys, F.struct(*values).alias("now"))
    return was.join(now, keys, "full").where(~F.col("was").eqNullSafe(F.col("now"))).select(*keys, *kept)


def price_digests(lines: DataFrame) -> DataFrame:
    """One number per event key that changes with any of its price lines.

    The lines are read once: names are decoded after they are added up per
    file.  The halves of the line hashes are summed as whole numbers, which is
    much faster than a sum of decimals."""
    # A null changes the digest too.
    values = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in BAR_VALUES]
    line = F.xxhash64("bar_time", *values)
    halves = lines.where(F.col("file_name").isNotNull()).select(
        "file_name", F.shiftright(line, 32).alias("high"), line.bitwiseAND(F.lit((1 << 32) - 1)).alias("low")
    )
    per_file = halves.groupBy("file_name").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    whole = F.col("high").cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("low").cast("decimal(19,0)")
    keyed = per_file.select(decode_price_file_name(F.col("file_name")).alias("k"), whole.alias("prices")).where("k.reason is null")
    return keyed.select(*[f"k.{c}" for c in EVENT_KEY], "prices").groupBy(*EVENT_KEY).agg(F.sum("prices").cast("decimal(38,0)").alias("prices"))


def refresh_momentum_study(spark: SparkSession, pages: DataFrame, lines: DataFrame, out_dir: str,
                           as_of: date | str = events.DEFAULT_AS_OF, buckets: int = 64,
                           digests: DataFrame | None = None) -> DataFrame:
    """Bring the study in ``out_dir`` to the state of ``pages`` and ``lines``
    and return its cohort statistics, which equal those of a study from
    scratch.  A new folder gets a whole study.

    Pages are told apart by ``page_id`` and content, so a changed or missing
    page counts as well as a new one.  An event whose index or type changes
    leaves its old cohorts.  Without changes nothing is written.
    ``digests`` are the ``price_digests`` of ``lines``, if they are known.
    """
    shared_dir(spark)  # for the checkpoints below

    def stored(name: str, schema: str, by: list[str]) -> KeyedTable:
        return KeyedTable(spark, f"{out_dir.rstrip('/')}/{name}", schema, by, buckets)

    page_table = stored("pages", ADDITIONS, ["page_id"])
    event_table, panel, stats = stored("events", EVENTS, EVENT_KEY), stored("panel", PANEL, EVENT_KEY), stored("statistics", STATS, cohorts.COHORT)

    page_digests = pages.select("page_id", F.xxhash64("html").alias("digest"))
    changed_pages = computed_once(_differing(page_table.rows(), page_digests, ["page_id"], ["digest"]))
    page_table.replace(changed_pages, _additions_by_page(pages.join(changed_pages, "page_id", "left_semi"), page_digests))

    additions = page_table.rows().select("page_id", F.explode("additions").alias("a")).select("page_id", "a.*")
    digests = digests if digests is not None else price_digests(lines)
    found = computed_once(events.windows_of(events.first_addition_rows(additions), as_of).join(digests, EVENT_KEY, "left"))
    compared = ["start", "end", *events.META_COLUMNS, "prices"]
    changed = computed_once(_differing(event_table.rows(), found, EVENT_KEY, compared, "index_name", "event_type", "n_days"))

    windows = computed_once(found.join(changed.select(*EVENT_KEY), EVENT_KEY, "left_semi"))
    new_panel = computed_once(_panel_of(windows, lines))
    panel.replace(changed, new_panel)

    left = changed.where("n_days > 0").select(F.explode(F.sequence(F.lit(1), "n_days")).alias("day_n"), "index_name", "event_type")
    touched = computed_once(left.unionByName(new_panel.select(*cohorts.COHORT)).dropna().distinct())
    stats.replace(touched, cohorts.momentum_cohort_stats(panel.rows().join(touched, cohorts.COHORT, "left_semi")))

    days = new_panel.groupBy(*EVENT_KEY).agg(F.max("day_n").alias("n_days"))
    event_table.replace(changed, windows.join(days, EVENT_KEY, "left"))
    return stats.rows()


def _additions_by_page(pages: DataFrame, digests: DataFrame) -> DataFrame:
    rows = ann_ops.additions(ann_ops.announcements_from_parts(parsed_pages(pages)))
    per_page = rows.groupBy("page_id").agg(F.collect_list(F.struct("row_pos", *EVENT_KEY, *events.META_COLUMNS)).alias("additions"))
    return pages.select("page_id").join(digests, "page_id").join(per_page, "page_id", "left")


def _panel_of(windows: DataFrame, lines: DataFrame) -> DataFrame:
    """Momentum panel rows of the given events alone: lines of other events'
    files are left out before their times are parsed.  The lines are shuffled
    once, by event key, for this choice and for all later steps."""
    keys = windows.select(*EVENT_KEY).hint("shuffle_hash")
    bars = prices.merged_bars(prices.event_lines(lines).join(keys, EVENT_KEY, "left_semi"))
    return panels.momentum_panel(events.event_features(events.stamped_bars(windows, bars)))


def changed_cohorts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count and mean of each cohort in two states of the statistics; a
    cohort that one of them lacks has count 0 and a null mean there."""
    def named(stats: DataFrame, state: str) -> DataFrame:
        return stats.select(*cohorts.COHORT, F.col("count").alias(f"count_{state}"), F.col("mean").alias(f"mean_{state}"))

    both = named(before, "before").join(named(after, "after"), cohorts.COHORT, "full")
    count = [F.coalesce(f"count_{s}", F.lit(0)).cast("long").alias(f"count_{s}") for s in ("before", "after")]
    return both.select(*cohorts.COHORT, count[0], "mean_before", count[1], "mean_after")
