"""Suffix order and recurring strings against plain sorting and counting."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from inclusio.llm.suffixes import recurring, suffix_order

repetitive = st.lists(st.sampled_from([b"a", b"b", b"abcab", b"aaaaaaaa", b"cabbage"]), max_size=40).map(b"".join)


@settings(max_examples=300, deadline=None)
@given(repetitive, st.integers(1, 60))
def test_order_and_recurring_strings(text, length):
    data = np.frombuffer(text, np.uint8)
    order = suffix_order(data, length)
    assert sorted(order) == list(range(len(text)))
    prefixes = [text[i : i + length] for i in order]
    assert prefixes == sorted(prefixes)
    whole = order[order <= len(text) - length]
    count = Counter(text[i : i + length] for i in whole)
    assert list(recurring(data, whole, length)) == [i for i in sorted(whole) if count[text[i : i + length]] > 1]
