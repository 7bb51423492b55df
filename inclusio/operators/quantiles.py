"""Exact grouped percentiles without gathering a group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a
group in one buffer, which fails when one group holds a large share of
the rows.  This operator gets the same numbers (linear interpolation at
position p*(n-1) of the sorted values) from the few values that matter:

1. a quantile sketch per group gives a narrow band of values around each
   wanted percentile, and the group's size;
2. values outside all bands are only counted, by the gap they fall into;
   equal values inside a band collapse to one row with a weight;
3. a running weight over gaps and bands gives each kept value its ranks,
   and the values at the wanted ranks are interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch errs by at most 1 / ACCURACY of a group's ranks; a band reaches
# several times as far to either side of its percentile.
ACCURACY = 10_000
BAND = 5 / ACCURACY

# A group up to this size is one band: there, a band would span few ranks.
ONE_BAND = 2 * ACCURACY


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    extra_aggs: Sequence = (),
) -> DataFrame:
    """One row per group of ``keys`` with one column per name in ``names``:
    the exact linear-interpolation percentile of ``value``.  Aggregates in
    ``extra_aggs`` (over the non-null values, as column ``_v``) are taken
    in the same pass and returned as further columns.

    The table of bands holds one row per group, so its size is set by the
    number of groups, never by the rows; it is broadcast to the values."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    ordered = sorted(probs)
    edges = [min(max(p + reach, 0.0), 1.0) for reach in (-BAND, BAND) for p in ordered]
    groups = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", edges, ACCURACY).alias("_edges"), *extra_aggs
    )
    known = [c for c in groups.columns if c != "_edges"]

    v, kept, gap = F.col("_v"), F.col("_n") <= ONE_BAND, F.lit(0)
    for i in range(len(ordered)):
        low, high = F.col("_edges")[i], F.col("_edges")[len(ordered) + i]
        kept = kept | v.between(low, high)
        gap = gap + (v > high).cast("int")
    gap = F.when(F.col("_n") <= ONE_BAND, 0).otherwise(gap)
    counted = (
        vals.join(F.broadcast(groups), keys, "inner")
        .select(*known, gap.alias("_gap"), F.when(kept, v).alias("_v"))
        .groupBy(*known, "_gap", "_v").agg(F.count(F.lit(1)).alias("_w"))
    )
    # The values that a gap only counts lie below the kept ones that follow it.
    order = Window.partitionBy(*keys).orderBy("_gap", F.col("_v").asc_nulls_first())
    ranked = (
        counted.withColumn("_hi", F.sum("_w").over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1)
        .withColumn("_lo", F.col("_hi") - F.col("_w") + 1)
        .where(F.col("_v").isNotNull())
    )
    pos = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    wanted = F.array(*[F.floor(x) for x in pos], *[F.ceil(x) for x in pos])
    picked = ranked.where(F.exists(wanted, lambda k: k.between(F.col("_lo"), F.col("_hi"))))
    per_group = picked.groupBy(*known).agg(F.collect_list(F.struct("_lo", "_hi", "_v")).alias("_rs"))

    def at(rank):
        return F.element_at(F.filter("_rs", lambda r: rank.between(r["_lo"], r["_hi"])), 1)["_v"]

    out = []
    for x, name in zip(pos, names):
        lo, hi = F.floor(x), F.ceil(x)
        out.append((at(lo) + (x - lo) * (at(hi) - at(lo))).alias(name))
    return per_group.select(*[c for c in known if c != "_n"], *out)
