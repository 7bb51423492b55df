"""Removed bytes against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from inclusio.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


def check(docs, length):
    texts = docs.select("doc_id", "text").collect()
    want = sorted((str(r.doc_id), kept) for r, kept in zip(texts, plain([r.text for r in texts], length)))
    got = repeats.without_repeats(docs, length).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == want
    for r in got:
        assert len(r.text.encode()) - len(r.kept) == sum(s.end - s.start for s in r.removed)


def test_stored_documents(small_docs):
    check(small_docs, 200)


def test_odd_documents(odd_docs):
    check(odd_docs, 30)


def test_shared_passages_in_changing_surroundings(spark, monkeypatch):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdé", k=n))
    passages = [letters(rng.randrange(15, 90)) for _ in range(12)]
    rows = [(i, "".join(rng.choice(passages) if rng.random() < 0.5 else letters(rng.randrange(40)) for _ in range(12))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    check(docs, 24)
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", 3)  # splits nearly every group
    check(docs, 24)


def test_a_common_line_is_not_gathered_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", 50)
    # One run with 400 surroundings, and one with 20.
    named = spark.range(420).select(F.when(F.col("id") < 400, 1).otherwise(2).alias("sampled"), F.col("id").alias("name"), F.lit(1).alias("n"), F.struct(F.col("id").alias("row"), F.lit(0).alias("start"), F.lit(9).alias("more")).alias("one"))
    few, many = repeats.unsettled(named)
    assert {r.sampled: r["count"] for r in few.groupBy("sampled").count().collect()} == {2: 20}
    assert many.count() == 400
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line, tail = letters(40), letters(30)
    rows = [(i, letters(60) + line + (tail if i % 9 == 0 else letters(30)) + letters(30)) for i in range(300)]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 60)


def test_empty_table(odd_docs):
    assert repeats.without_repeats(odd_docs.limit(0)).count() == 0
