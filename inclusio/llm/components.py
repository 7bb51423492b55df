"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inclusio.session import shared_dir


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of
    the edges ``a``, ``b``.

    Large-star and small-star steps alternate until every node points at its
    root.  Each step joins the edges with one minimum per node, so a node with
    many neighbours is never gathered in one place, and is checkpointed, so a
    lost executor costs one step.
    """
    shared_dir(edges.sparkSession)
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = small.unionAll(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges; sums of hashes in decimal cannot overflow."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
