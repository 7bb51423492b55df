"""Tables that jobs keep between runs: saved once per state of the inputs, or
updated in place bucket by bucket."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inclusio.session import is_complete, path_exists

BUCKET = "_bucket"


def _note(spark: SparkSession, path: str):
    """What a completed table was made from, and its schema; None without one."""
    note = f"{path}/_made_from"
    return spark.read.schema("made_from string, schema string").json(note).first() if is_complete(spark, note) else None


def save_stage(spark: SparkSession, build, path: str, made_from: str, *by: str) -> DataFrame:
    """Write the table that ``build()`` returns to ``path``, with a folder for
    each value of the columns ``by``, and read it back.  A table completed there
    before is read as it is if it was ``made_from`` the same inputs and
    parameters.  The note about that lies in the table's own folder, so it goes
    when the table is replaced."""
    note = _note(spark, path)
    if note and note.made_from == made_from:
        schema = T.StructType.fromJson(json.loads(note.schema))
    else:
        table = build()
        schema = table.schema
        table.write.mode("overwrite").partitionBy(*by).parquet(path)
        spark.range(1).select(F.lit(made_from).alias("made_from"), F.lit(schema.json()).alias("schema")).write.json(f"{path}/_made_from")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class KeyedTable:
    """A table whose rows lie in one folder for each bucket of the hash of the
    columns ``by``.  An update reads and rewrites only the buckets that hold
    its keys.

    Updates are written beside the table first.  If a run stops while they are
    put in place, the next one to open the table finishes that, so no bucket is
    lost.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, by: list[str], buckets: int = 64):
        self.spark, self.path, self.by, self.buckets = spark, path, by, buckets
        self.schema = spark.createDataFrame([], schema).schema
        # A bucket without rows is stored as one row that is not live: folders
        # are replaced, never removed.
        self.stored = T.StructType([*self.schema.fields, T.StructField("_live", T.BooleanType()), T.StructField(BUCKET, T.IntegerType())])
        self._finish()

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(self.buckets)).cast("int")

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.stored).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], self.stored)

    def _finish(self) -> None:
        """Put the last written update in place, unless that is done."""
        ready, done = _note(self.spark, f"{self.path}.next"), _note(self.spark, f"{self.path}.done")
        if ready and not (done and done.made_from == ready.made_from):
            rows = self._read(f"{self.path}.next").repartition(BUCKET)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path)
            save_stage(self.spark, lambda: self.spark.range(0), f"{self.path}.done", ready.made_from)

    def rows(self) -> DataFrame:
        return self._read(self.path).where("_live").select(*self.schema.names)

    def near(self, keys: DataFrame) -> DataFrame:
        """The rows of all buckets that hold any of ``keys``."""
        return self._in(self._buckets(keys))

    def _buckets(self, keys: DataFrame) -> list[int]:
        return [r[0] for r in keys.select(self.bucket_of()).distinct().collect()]

    def _in(self, buckets: list[int]) -> DataFrame:
        return self._read(self.path).where(F.col("_live") & F.col(BUCKET).isin(buckets)).select(*self.schema.names)

    def update(self, keys: DataFrame, build) -> None:
        """Replace the buckets that hold any of ``keys`` by what ``build``
        returns for their rows.  Without keys nothing is written."""
        buckets = self._buckets(keys)
        if not buckets:
            return

        def written() -> DataFrame:
            rows = build(self._in(buckets)).select(*self.schema.names, F.lit(True).alias("_live"), self.bucket_of().alias(BUCKET))
            marks = self.spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int").withColumn("_live", F.lit(False))
            return rows.unionByName(marks, allowMissingColumns=True).select(*self.stored.names).repartition(BUCKET)

        save_stage(self.spark, written, f"{self.path}.next", uuid.uuid4().hex, BUCKET)
        self._finish()

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Drop the rows with these ``keys`` (values of ``by``) and add ``rows``."""
        gone = keys.select(*[F.col(c).alias(f"_{c}") for c in self.by]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.by]
        self.update(keys, lambda old: old.join(gone, same, "left_anti").unionByName(rows.select(*self.schema.names)))
