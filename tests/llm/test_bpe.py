"""Ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inclusio.llm.bpe import Encoder, Merges, decode, encode


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        return Encoder(f.read())


def same(tokenizer, docs):
    want = sorted((str(r.doc_id), ids, tokenizer.decode(ids, skip_special_tokens=False)) for r in docs.collect() for ids in [tokenizer.encode(r.text or "", add_special_tokens=False).ids])
    got = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in decode(encode(docs)).collect())
    assert got == want


def test_whole_texts(tokenizer, odd_docs, small_docs):
    same(tokenizer, small_docs)
    same(tokenizer, odd_docs)
    assert decode(encode(odd_docs.limit(0))).count() == 0


# Made up to touch borders: contractions, combining marks, rare white space and special tokens.
@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*"abcdeinorst THE'.,|2<>\n\t", "é", "́", "İ", "Σ", "ß", "\x85", "　", "\x1c", "日", "🙂", "'s", "ing", "</w>", "<|endoftext|>"]), max_size=60).map("".join))
def test_any_text(encoder, tokenizer, text):
    assert np.frombuffer(encoder.of([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=30), st.text("abc", min_size=1, max_size=20))
def test_made_up_merges(picks, word):
    """Against merges replayed one by one, for merges in any order."""
    tokens, merges = [*"abc", "a</w>", "b</w>", "c</w>"], []
    for i, j in picks:
        left, right = tokens[i % len(tokens)], tokens[j % len(tokens)]
        if not left.endswith("</w>") and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    parts = [*word[:-1], word[-1] + "</w>"]
    while found := [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]:
        _, i = min(found)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    got = np.frombuffer(Merges({t: i for i, t in enumerate(tokens)}, merges).encode(word), "<u4")
    assert [tokens[i] for i in got] == parts
