"""Classifiers and the language model on held-out rows that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from inclusio.llm import language_model, quality, toxicity

BAD = ["gruntface", "snarlhead", "mudbrain"]


def made_up_docs(spark, n=900):
    """Texts of invented words: a fifth holds an invented insult, another fifth is noise."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(20, 120))
        toxic, noise = rng.random() < 0.2, rng.random() < 0.2
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(BAD) + rng.choice(["", "s", "ly!"])
        rows.append((i, "!! ".join(text).upper() if noise else " ".join(text), "en", f"s{i % 7}", int(toxic), int(not noise)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int").repartition(4).cache()


@pytest.fixture(scope="module")
def docs(spark):
    return made_up_docs(spark)


def test_toxicity_of_unseen_rows(docs):
    training = F.col("doc_id") % 4 != 0
    weights = toxicity.learn(docs.where(training), docs.where(training).select("doc_id", "toxic"))
    rows = docs.where(~training).select("toxic", toxicity.score(F.col("text"), weights).alias("s")).collect()
    caught = [r.s >= 0.3 for r in rows if r.toxic]
    false = [r.s >= 0.3 for r in rows if not r.toxic]
    assert np.mean(caught) > 0.9 and np.mean(false) < 0.1


def test_quality_of_unseen_rows(docs):
    model = quality.learn(docs, docs.where("doc_id % 4 != 0").select("doc_id", "quality"))
    rows = docs.where("doc_id % 4 = 0").withColumn("s", quality.score(docs, model)).collect()
    assert all((r.s >= quality.THRESHOLD) == bool(r.quality) for r in rows)


def test_classifiers_take_odd_rows(odd_docs, docs):
    labels = docs.select("doc_id", "toxic", "quality")
    weights = toxicity.learn(docs, labels)
    scores = odd_docs.select(toxicity.score(F.col("text"), weights).alias("s"), quality.score(odd_docs, quality.learn(docs, labels)).alias("q")).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.s <= 1 and 0 <= r.q <= 1 for r in scores)
    none = labels.limit(0)
    assert toxicity.learn(docs, none)[-1] < 0
    assert quality.good_documents(odd_docs, none).count() == odd_docs.count()


def test_base_score_is_the_plain_formula(odd_docs, small_docs):
    for docs in (small_docs, odd_docs.where("doc_id is not null")):
        held_out = F.col("doc_id") % 5 == 0
        lower = {i: i + 32 for i in range(65, 91)}
        import re

        rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(lower)) + [None]) for r in docs.collect()]
        counts = Counter(w for i, words in rows if i % 5 for w in words)
        total, distinct = sum(counts.values()), len(counts)
        want = sorted((i, len(w), sum(counts[x] > 0 for x in w), total, round(sum(log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w), 4)) for i, w in rows)
        got = language_model.score(docs, held_out).collect()
        assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want


def test_context_helps_where_passages_repeat(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = [word() for _ in range(30)]
    rows = [(i, " ".join([word() for _ in range(30)] + (passage if i % 2 else []))) for i in range(300)]
    scored = language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 < 2).where("held_out")
    gain = {r.k: r.g for r in scored.groupBy((F.col("doc_id") % 2).alias("k")).agg(F.avg(F.col("score") - F.col("base_score")).alias("g")).collect()}
    assert gain[1] > 20 and gain[0] > -1


def test_rare_passages_are_learned_in_a_large_corpus(spark):
    """Seven million tokens, and a made-up passage that occurs six times in them."""
    passage = " ".join(f"passage{i}" for i in range(20))
    texts = spark.range(70).select("id", F.repeat(F.lit("filler "), 100_000)).unionAll(spark.range(100, 107).select("id", F.lit(passage)))
    row = language_model.score(texts.toDF("doc_id", "text"), F.col("doc_id") == 100).where("held_out").first()
    assert row.train_tokens > 7_000_000 and row.score > row.base_score + 60


def plain_tree_scores(training, texts):
    """Each text's base score and what the tree adds, in plain Python; texts are
    lists of words."""
    closed = lambda words: [None, *words, None]
    count = [Counter(), Counter(), Counter(), Counter()]
    for words in map(closed, training):
        count[1].update((w,) for w in words[1:])
        for n in (2, 3):
            count[n].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    total, distinct = sum(count[1].values()), len(count[1])
    base = lambda w: (count[1][w,] + 0.1) / (total + 0.1 * (distinct + 1))
    chance, left = {}, {}
    after = lambda s: base(s[0]) if len(s) == 1 else chance.get(s) or after(s[1:]) * left.get(s[:-1], 1)
    for n in (2, 3):
        listed = {}
        for s, times in count[n].items():
            if times >= language_model.MIN_COUNT:
                listed.setdefault(s[:-1], []).append((s, times, after(s[1:])))
        for context, found in listed.items():
            seen = count[n - 1][context]
            new = {s: (times + p) / (seen + 1) for s, times, p in found}
            rest = max(1 - sum(new.values()), 1e-6) / max(1 - sum(p for _, _, p in found), 1e-6)
            gain = sum(times * log(new[s] / p) for s, times, p in found) + (seen - sum(t for _, t, _ in found)) * log(rest)
            if gain >= language_model.MIN_GAIN + len(found):
                chance |= new
                left[context] = rest
    out = []
    for words in map(closed, texts):
        strings = [tuple(words[max(0, i - 2) : i + 1]) for i in range(1, len(words))]
        out.append((sum(log10(base(w)) for w in words[1:]), sum(log10(after(s) / base(s[-1])) for s in strings)))
    return out


@pytest.mark.parametrize("head", [0, 50, 1 << 20])
def test_tree_against_plain_python(spark, monkeypatch, head):
    """The same scores whether tasks hold the tree or join it."""
    monkeypatch.setattr(language_model, "HEAD", head)
    rng = random.Random(5)
    passages = [[f"w{rng.randrange(40)}" for _ in range(12)] for _ in range(8)]
    texts = [sum(rng.choices(passages, k=2), [f"w{rng.randrange(60)}" for _ in range(rng.randrange(9))]) for _ in range(120)] + [[]] * 40
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.base_score, r.score - r.base_score) for r in language_model.score(docs, F.col("doc_id") % 5 == 0).collect()}
    want = plain_tree_scores([t for i, t in enumerate(texts) if i % 5], texts)
    assert max(added for _, added in want) > 5 and all(got[i] == pytest.approx(w, abs=1e-6) for i, w in enumerate(want))


def test_scores_do_not_depend_on_partitions(small_docs):
    def scores(partitions):
        rows = language_model.score(small_docs.repartition(partitions), F.col("doc_id") % 10 == 0).collect()
        return {r.doc_id: (r.base_score, r.score) for r in rows}

    want = scores(1)
    assert sum(s > b + 1 for b, s in want.values()) > len(want) / 4
    for partitions in (20, 200):
        got = scores(partitions)
        assert got.keys() == want.keys() and all(got[i] == pytest.approx(want[i], abs=1e-6) for i in want)


def test_frequent_strings_are_counted_exactly(small_docs):
    """Against strings of plain Python, each text between two ends."""
    counts = Counter()
    for r in small_docs.select("text").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = [None, *re.findall("[^ \t-\r]+", text), None]
        for n in (2, 3):
            counts.update((n, *words[i : i + n]) for i in range(len(words) - n + 1))
    want = Counter(k[0] for k, n in counts.items() if n >= 7)
    texts = small_docs.select(F.coalesce("text", F.lit("")).alias("text")).repartition(9)
    assert {r["size"]: r["count"] for r in language_model.frequent_strings(texts, 7).groupBy("size").count().collect()} == want


def test_language_model_without_training_rows(odd_docs):
    assert language_model.score(odd_docs, F.lit(True)).count() == odd_docs.count()
    assert language_model.score(odd_docs.limit(0), F.lit(False)).count() == 0
