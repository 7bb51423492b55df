"""Whiten embedding vectors with distributed block matrices.

Entries are first rounded down to a grid, so that equal vectors compare equal
and sums are whole numbers.  The mean and the covariance are taken over the
distinct vectors, so copies do not pull them.  The centred rows form a
BlockMatrix; its transpose times itself is the scatter, which is as small as
the vectors are long.  Its eigenvectors, scaled, make the matrix that the
blocks of all rows are multiplied by.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inclusio.session import run_dir

BLOCK_ROWS = 1024

#: Blocks that one task multiplies and adds up at most, where there are many.
TASK_BLOCKS = 16

#: Added to grid positions, which keeps those of common embeddings positive.
ORIGIN = 1_000_000

#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """What the distinct vectors gave: how many there are, the sums of their
    grid positions, each component's share of the variance, the matrix that
    whitens centred rows, and how far the whitened covariance is from the
    identity (largest entry)."""

    n: int
    sums: list[int]
    explained: list[float]
    matrix: np.ndarray
    identity_error: float


def grid_rows(vectors: DataFrame, steps: int) -> DataFrame:
    """``vec_id`` and grid positions ``x`` of the usable vectors, written to
    the shared folder and numbered from 0 in ``index``."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + F.lit(ORIGIN).cast("long"))
    path = run_dir(vectors.sparkSession, "vectors")
    # The id holds the task in its upper bits and the row in the lower 33.
    vectors.where((F.size("embedding") > 0) & usable).select("vec_id", x.alias("x"), F.monotonically_increasing_id().alias("place")).write.parquet(path)
    rows = vectors.sparkSession.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return rows.join(tasks, "task").select("vec_id", "x", (F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("index"))


def centred(n: int, sums: list[int]):
    """A row's exact distances from the mean, times ``n``."""
    return F.zip_with("x", F.lit(sums).cast("array<bigint>"), lambda x, s: x * F.lit(n).cast("long") - s)


def _blocks(rows: DataFrame, n: int, sums: list[int]) -> BlockMatrix:
    vector = array_to_vector(F.transform(centred(n, sums), lambda d: d / F.lit(float(n))))
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", vector.alias("vector")), "vector")
    return IndexedRowMatrix(indexed).toBlockMatrix(BLOCK_ROWS, len(sums))


def _scatter(m: BlockMatrix, partitions: int) -> np.ndarray:
    """The transpose of ``m`` times ``m``.  All products belong to one block of
    the result, so they are added up in parts first."""
    blocks = -(-m.numRows() // BLOCK_ROWS)
    parts = max(min(blocks, partitions), blocks // TASK_BLOCKS)
    product = m.transpose()._java_matrix_wrapper.call("multiply", m._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, m.numCols(), m.numCols()).toLocalMatrix().toArray()


def _project(m: BlockMatrix, matrix: np.ndarray) -> BlockMatrix:
    spark = m.blocks.ctx
    block = Matrices.dense(*matrix.shape, matrix.ravel(order="F").tolist())
    return m.multiply(BlockMatrix(spark.parallelize([((0, 0), block)], 1), *matrix.shape))


def learn(rows: DataFrame, components: int) -> Whitening | None:
    """Mean and whitening matrix of the distinct vectors of :func:`grid_rows`;
    None without any.  Vectors must have one length (ValueError)."""
    spark = rows.sparkSession
    path = run_dir(spark, "distinct-vectors")
    rows.groupBy("x").agg(F.min("index").alias("index")).write.parquet(path)
    distinct = spark.read.parquet(path)
    n = distinct.count()
    if not n:
        return None
    # One row per dimension.
    totals = distinct.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("x").alias("n")).orderBy("at").collect()
    if any(t.n != n for t in totals):
        raise ValueError("the vectors differ in length")
    sums = [t["sum"] for t in totals]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fit = _blocks(distinct, n, sums)
    values, directions = np.linalg.eigh(_scatter(fit, partitions) / n)
    total = values.sum()
    kept = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * total]
    if not kept:
        return Whitening(n, sums, [], np.empty((len(sums), 0)), 0.0)
    matrix = directions[:, kept] / np.sqrt(values[kept])
    after = _scatter(_project(fit, matrix), partitions) / n
    return Whitening(n, sums, (values[kept] / total).tolist(), matrix, float(np.abs(after - np.eye(len(kept))).max()))


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64) -> DataFrame:
    """Whitened vectors of the rows of ``vectors`` (``vec_id``, ``embedding``).

    One row per usable vector: ``vec_id``; ``whitened``, its positions along
    the first ``components`` principal components in standard deviations;
    ``explained``, each component's share of the variance; ``deviation``, the
    exact squared distance from the mean in grid steps, times the square of
    ``n``, the number of distinct vectors; and ``identity_error``.

    Vectors that are null, empty or hold null or non-finite entries are left
    out.  Repeated rows stay, but count once for mean and covariance.  Where
    the vectors span fewer dimensions, fewer components are returned; equal
    vectors have none.  Other columns are ignored; an empty table gives no rows.
    """
    rows = grid_rows(vectors, steps)
    model = learn(rows, components)
    n, sums, explained, matrix, error = model or Whitening(1, [], [], np.empty((0, 0)), 0.0)
    square = F.aggregate(centred(n, sums), F.lit(0).cast("decimal(38,0)"), lambda s, d: (s + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    if explained:
        product = _project(_blocks(rows, n, sums), matrix).toIndexedRowMatrix()
        found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model).select("index", vector_to_array("vector").alias("whitened"))
        rows = rows.join(found, "index")
    else:
        rows = rows.withColumn("whitened", F.array().cast("array<double>"))
    return rows.select(
        "vec_id", "whitened", F.lit(explained).cast("array<double>").alias("explained"), square.alias("deviation"), F.lit(n).cast("long").alias("n"), F.lit(error).alias("identity_error")
    )
