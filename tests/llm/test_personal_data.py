"""Rule-based spans against the same rules in plain Python, and the votes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Row

from inclusio.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Strings made up to be near the rules' edges; no number belongs to anyone.
EDGES = [
    "a@b a@b.c..d x.y+z%1@h-1.org, a@b.c_d@e.f",
    "256.1.1.1 255.255.255.255 001.02.3.4 1.2.3 1.2.3.4.5 99999999999.1.1.1 1.1.1.999.1.1.1.1",
    "4111111111111111 4111-1111 1111-1111 4111  1111 1111 1111 41111111111111111111111 1 2 4111 1111 1111 1111",
    "378282246310005 4111111111111112 0000 0000 0000 00",
    "+1 (555) 010-2000, +12 +123456789 +1234567890 ++1 555 010 2000. +1)))555-010-2000((( +1234567890123456",
    "é🙂 a@b.co é +15550102000",
    '"token = "0f1e2d3c4b5a69788796a5b4c3d2e1f00112233"',
]


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": kind == "ip" and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if ok:
                found.append((m.start(), rank, m.end(), kind))
    return [(k, s, e) for s, _, e, k in sorted(found)]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame([(1000 + i, t) for i, t in enumerate(EDGES)], "doc_id long, text string")


def test_spans_by_rule(odd_docs, small_docs, edges):
    for docs in (odd_docs, small_docs, edges):
        texts = docs.select("doc_id", "text").collect()
        got = sorted((str(r.doc_id), [(s.kind, s.start, s.end) for s in r.base]) for r in pd.find(docs).collect())
        assert got == sorted((str(r.doc_id), plain_spans(r.text)) for r in texts)


def test_masking_keeps_the_rest(edges, odd_docs):
    got = {r.doc_id: r.text for r in pd.masked(edges).collect()}
    assert got[1005] == "é🙂 <email> é <phone>"
    masked = pd.masked(odd_docs)
    assert masked.columns == odd_docs.columns
    assert {r.doc_id: r.text for r in masked.where("doc_id in (0, 3, 5)").collect()} == {r.doc_id: r.text for r in odd_docs.where("doc_id in (0, 3, 5)").collect()}


def test_a_secret_is_learned_from_votes(spark):
    # Made-up keys and order numbers.
    rows = [(i, f'text token = "{i:04x}f1e2d3c4b5a6978{i:04x}8796a5b4" more') for i in range(40)] + [(i, f"see item abcdefghijklmnop-{i} there") for i in range(40, 80)]
    got = {r.doc_id: [s.kind for s in r.spans] for r in pd.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == ["secret"] for i in range(40))
    assert not any(got[i] for i in range(40, 80))


def test_long_tokens_are_masked_whole(spark):
    # Made-up tokens of up to thousands of characters; one has its first digit late.
    part = "aB3dE5gH7jK9mN1p-_"
    tokens = ["eyJ" + (part * 300)[:n] for n in (253, 254, 339, 5000)] + ["eyJ" + "aBcD" * 20 + part * 15]
    rows = [(i, f'send token = "{tokens[i % 5]}" now') for i in range(40)] + [(i, f"see item abcdefghijklmnop-{i} there") for i in range(40, 80)]
    got = {r.doc_id: r.text for r in pd.masked(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[i] for i in range(40)} == {'send token = "<secret>" now'}
    assert all(got[i] == text for i, text in rows[40:])


def test_reliabilities_find_the_better_labeler():
    vote = lambda a, b, c, d, e, n: Row(**dict(zip(pd.VOTES, (a, b, c, d, e))), n=n)
    # The first three labelers agree; the last one is at odds with them.
    rows = [vote(1, 1, 1, 0, -1, 50), vote(-1, -1, -1, 0, 1, 50), vote(1, 1, 1, 0, 1, 5), vote(-1, -1, -1, 0, -1, 5)]
    yes, no, *_ = pd.reliabilities(rows)
    assert yes > 0.95 and no < 0.05


def test_empty_table(edges):
    assert pd.find(edges.limit(0)).count() == 0 and pd.masked(edges.limit(0)).count() == 0
