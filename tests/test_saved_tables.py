"""Tables updated bucket by bucket: what changes, what stays, and stops part way."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import DataFrameWriter

from inclusio.sources.saved_tables import KeyedTable, save_stage

SCHEMA = "name string, value int"


def rows(table):
    return sorted((r.name or "", r.value) for r in table.rows().collect())


def stamps(path):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{path}/_bucket=*")}


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["name"], buckets=8)
    assert rows(table) == []
    first = spark.createDataFrame([(c, i) for i, c in enumerate("abcdefgh")] + [(None, 9)], SCHEMA)
    table.replace(first, first)
    before = stamps(table.path)
    assert len(rows(table)) == 9 and len(before) > 2
    new = spark.createDataFrame([("a", 100), ("a", 101)], SCHEMA)
    table.replace(new, new)
    assert [v for n, v in rows(table) if n == "a"] == [100, 101] and len(rows(table)) == 10
    after = stamps(table.path)
    assert sum(after[p] != t for p, t in before.items()) == 1
    table.replace(new.limit(0), new.limit(0))
    assert stamps(table.path) == after
    table.replace(first, first.limit(0))  # every row goes, emptied buckets included
    assert rows(KeyedTable(spark, table.path, SCHEMA, ["name"], buckets=8)) == []


def test_an_update_that_stops_half_way_is_finished(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["name"], buckets=4)
    first = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    table.replace(first, first)
    real = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if path == table.path:
            raise OSError("stopped")
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    new = spark.createDataFrame([("a", 5)], SCHEMA)
    with pytest.raises(OSError):
        table.replace(new, new)
    monkeypatch.undo()
    assert rows(KeyedTable(spark, table.path, SCHEMA, ["name"], buckets=4)) == [("a", 5), ("b", 2)]


def test_saved_stage_follows_its_inputs(spark, tmp_path):
    path = str(tmp_path / "s")
    empty = spark.createDataFrame([], SCHEMA)
    assert save_stage(spark, lambda: empty, path, "one", "name").columns == ["name", "value"]
    assert save_stage(spark, lambda: 1 / 0, path, "one", "name").count() == 0
    assert save_stage(spark, lambda: spark.createDataFrame([("007", 1)], SCHEMA), path, "two", "name").first() == ("007", 1)
