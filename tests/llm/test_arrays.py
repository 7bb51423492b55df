"""Running combinations and excerpts against plain slices."""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from inclusio.llm.arrays import excerpt, running, text_blocks


def test_running_sums_and_maxima(spark):
    rng = random.Random(3)
    rows = [([rng.randint(-9, 99) for _ in range(n)],) for n in (0, 1, 2, 3, 64, 65, 1000)]
    got = spark.createDataFrame(rows, "v array<int>").select("v", running(F.col("v"), lambda a, b: a + b).alias("sums"), running(F.col("v"), F.greatest).alias("most"))
    for r in got.collect():
        assert (r.sums, r.most) == (list(accumulate(r.v)), list(accumulate(r.v, max)))


def test_excerpts_count_code_points(spark):
    text = "aé🙂\n" * 1200
    spans = [(0, 0), (0, 1), (1023, 1024), (1023, 1025), (1024, 2048), (3, 4799), (0, 4800), (4800, 4800), (4790, 4800)]
    rows = spark.createDataFrame([(text, a, b) for a, b in spans], "t string, a int, b int")
    got = rows.select("a", "b", excerpt(text_blocks(F.col("t")), F.col("a"), F.col("b")).alias("e")).collect()
    assert {(r.a, r.b): r.e for r in got} == {(a, b): text[a:b] for a, b in spans}
