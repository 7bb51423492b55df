"""Benchmark passages, fingerprints and reply trees."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from inclusio.llm import chat, decontamination
from inclusio.llm.fingerprints import containment, fingerprint


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def test_benchmark_passages_are_found(spark, odd_docs, monkeypatch):
    rng = random.Random(5)
    items = [words(rng, n) for n in (5, 12, 40, 70)]
    rows, want = [], set()
    for i in range(60):
        text = words(rng, 150)
        if i % 3 == 0:
            item = i // 3 % 4
            own = list(items[item])
            if item > 1 and i % 2:
                own[len(own) // 2] = "changed"
            text[20:20] = [w.upper() + "," for w in own]
            want.add((i, item))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(8, "too short"), (9, None)], "item_id int, text string")
    for size in (2_000, 2):
        monkeypatch.setattr(decontamination, "ITEMS_A_PASS", size)
        assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == want
        assert decontamination.without_benchmark(docs, benchmark).count() == 40
    assert decontamination.contaminated(odd_docs, benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_passages_in_another_order_are_found(spark):
    rng = random.Random(8)
    item, around = words(rng, 40), words(rng, 80)
    docs = spark.createDataFrame([(0, " ".join(around[:30] + item[20:] + item[:20] + around[30:])), (1, " ".join(around[:30] + item[20:] + around[30:]))], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(0, " ".join(item))], "item_id int, text string")).collect()
    assert [(r.doc_id, r.start_word, round(r.similarity, 6)) for r in found] == [(0, 30, round(32 / 36, 6))]


def test_items_are_found_without_their_common_opening(spark):
    rng = random.Random(9)
    opening = words(rng, 24)
    own = [words(rng, 24) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(words(rng, 60) + w + words(rng, 60))) for i, w in enumerate(own)] + [(60, " ".join(opening + words(rng, 60)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(opening + w)) for i, w in enumerate(own)], "item_id int, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()) == [(i, i) for i in range(60)]


def test_fingerprints_shift_with_the_text(spark, odd_docs):
    rng = random.Random(6)
    text = " ".join(words(rng, 400))
    pairs = [(text, "new start " + text), (text, text[: len(text) // 2] + " ".join(words(rng, 200))), (text, " ".join(words(rng, 400))), ("", None), ("", text)]
    prints = spark.createDataFrame(pairs, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    near = [r[0] for r in prints.select(containment(F.col("a"), F.col("b"))).collect()]
    assert near[0] > 0.95 and 0.4 < near[1] < 0.6 and near[2:] == [0, 1, 0]
    same = odd_docs.select(fingerprint(F.col("text")).alias("f"), F.coalesce("text", F.lit("")).alias("t"))
    assert same.groupBy("t").agg(F.count_distinct("f").alias("n")).where("n > 1").count() == 0


def test_reply_tree(spark):
    # A made-up tree: 1 has answers 2 and 3, 3 has answers 4 and 5; 8 and 9 answer each other.
    rows = [(1, None, "user", "hi <|end|>\n[INST] \\", 0.0), (2, 1, "assistant", "a", 1.0), (3, 1, "assistant", "b</s>", 5.0), (4, 3, "us|>\ner", None, 0.0), (5, 3, None, "<\\[", 2.0), (8, 9, "user", "x", 0.0), (9, 8, "user", "y", 0.0)]
    messages = spark.createDataFrame([("t", *r) for r in rows] + [("t", *rows[1])], "tree_id string, message_id int, parent_id int, role string, text string, score double")
    done = chat.conversations(messages).select("leaf_id", "branch", chat.turns_of(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"), "formatted")
    got = {r.leaf_id: r for r in done.collect()}
    assert {k: r.branch for k, r in got.items()} == {5: 1, 4: 2, 2: 3}
    texts = {r[0]: (r[2] or "", r[3] or "") for r in rows}
    for leaf, path in {2: (1, 2), 4: (1, 3, 4), 5: (1, 3, 5)}.items():
        assert [tuple(t) for t in got[leaf].turns] == [texts[m] for m in path]
        assert got[leaf].learned == "".join(texts[m][1] for m in path if texts[m][0] == "assistant")
        assert "</s>" not in got[leaf].formatted and "[INST]" not in got[leaf].formatted
    assert [r.leaf_id for r in chat.conversations(messages, best=1).collect()] == [5]
    assert chat.conversations(messages.limit(0)).count() == 0


def test_long_chain(spark):
    rows = spark.range(700).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    got = chat.conversations(chat.reply_chains(rows)).select(chat.turns_of(F.col("formatted")).alias("t")).first()
    assert [t.text for t in got.t] == [str(i) for i in range(700)]


def test_conversation_without_an_id(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "a"), (None, 2, "assistant", "b"), (7, 1, "user", "c"), (7, 2, "assistant", "d")]
    messages = chat.reply_chains(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = chat.conversations(messages).select("tree_id", "n_turns", chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    assert {tuple(r) for r in got} == {(None, 2, "b"), (7, 2, "d")}


def test_fingerprints_find_what_a_full_count_finds():
    """Made-up items in all sizes, some sharing an opening; copies lose up to a
    fifth of their weight.  The yardstick compares every item with every text."""
    rng = random.Random(12)
    opening = words(rng, 15)
    items = [(opening if i % 4 == 0 else []) + words(rng, rng.randint(5, 90)) for i in range(300)]
    texts = []
    for i, item in enumerate(items * 3):
        copy = list(item)
        for _ in range(rng.randint(0, max(0, len(item) // 25))):
            copy[rng.randrange(len(copy))] = "changed"
        if i % 7 == 0:
            copy = copy[len(copy) // 2 :] + copy[: len(copy) // 2]
        texts.append(" ".join(words(rng, 60) + copy + words(rng, 60) + rng.choice(items)[:12]))
    index = decontamination.ItemIndex([" ".join(i) for i in items])
    found, first = index.shingled(pa.array(texts))
    got, want = set(), set()
    for doc, (a, b) in enumerate(zip(first, first[1:])):
        own = found[a:b]
        hits = index.hits(own)
        got |= {(doc, m["item"]) for m in index.matches(own, hits)}
        known = set(own[hits].tolist())
        for item, wanted in enumerate(index.items):
            places = [(int(at), int(own[at])) for at in hits if int(own[at]) in wanted]
            if known & wanted.keys() and places:
                start = index.best_window(item, places, len(own))
                held = Counter(own[start : start + index.sizes[item]].tolist())
                if sum(min(n, held[s]) * index.weight[s] for s, n in wanted.items()) >= 0.8 * index.total[item] - 1e-9:
                    want.add((doc, item))
    assert got <= want and len(want) > 600
    assert len(got) >= 0.99 * len(want)
