"""Packed pieces against ids from the tokenizer itself."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from inclusio.llm.packing import hilbert_keys, pack


def check(docs, length):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        want[r.doc_id].append(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, length=length).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, r.doc_tokens, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == want.keys()
    for doc_id, texts in want.items():
        found = defaultdict(list)
        for start, _, ids in pieces[doc_id]:
            for k, x in enumerate(ids, start):
                found[k].append(x)
        for k, values in found.items():
            assert sorted(values) == sorted(t[k] for t in texts if k < len(t))
        assert sum(len(ids) for *_, ids in pieces[doc_id]) == sum(map(len, texts))
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= length
    return sequences


def test_every_token_lies_in_one_piece(odd_docs, small_docs):
    check(odd_docs, 64)
    sequences = check(small_docs, 2048)
    assert sum(sum(n for _, n in p) < 2048 for p in sequences.values()) <= 8


def test_empty_table(odd_docs):
    assert pack(odd_docs.limit(0)).count() == 0


def test_neighbours_on_the_curve_touch():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
