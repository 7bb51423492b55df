"""Fingerprints and groups against plain rules."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from inclusio.llm.components import connected
from inclusio.llm.simhash import Golay, links, near_duplicates


def plain_fingerprint(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(prints):
    """Smallest index of each value's component, links at two bits or fewer."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_against_all_pairs(odd_docs, small_docs):
    for docs in (odd_docs.where("doc_id is not null").select("doc_id", "text"), small_docs.select("doc_id", "text")):
        rows = sorted(docs.collect(), key=lambda r: r.doc_id)
        prints = [plain_fingerprint(r.text) for r in rows]
        want = sorted((r.doc_id, p, rows[k].doc_id) for r, p, k in zip(rows, prints, roots(prints)))
        got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect())
        assert got == want


def test_every_pair_within_two_bits_is_linked(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(8):
            prints.add(p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = lambda x: x - 2**64 if x >> 63 else x
    values = sorted(map(signed, prints))
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) % 2**64).bit_count() <= 2}
    got = links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {tuple(r) for r in got.collect()} == want


def test_golay_decodes_three_errors():
    golay, rng = Golay(), np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 200)
    code = words ^ golay.errors[np.bitwise_xor.reduce([np.where(words >> i & 1, r, 0) for i, r in enumerate(golay.remainders)])]
    for _ in range(3):
        flips = np.bitwise_or.reduce(1 << rng.integers(0, 23, (3, 200)), axis=0)
        assert (golay.index(code ^ flips) == code >> 11).all()


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame(random.Random(2).sample(chain + star, 120) + [(5, 5)], "a long, b long")
    got = {r.node: r.root for r in connected(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(200, 260))}}
    assert connected(edges.limit(0)).count() == 0


def test_empty_table(odd_docs):
    assert near_duplicates(odd_docs.where(F.lit(False))).count() == 0
