"""Suffix order by a difference cover of period three.

Suffixes at two of every three positions are named by their first three
symbols; the string of names is sorted in the same way.  With these ranks, any
two suffixes are compared by at most two symbols and one rank, which merges the
remaining third.
"""

from __future__ import annotations

import numpy as np


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair, in the order of the pairs."""
    size = int(b.max(initial=0)) + 1
    if (int(a.max(initial=0)) + 1) * size >= 2**63:
        a = np.unique(a, return_inverse=True)[1]
    return a.astype(np.int64) * size + b


def suffix_order(symbols: np.ndarray, reach: int) -> np.ndarray:
    """All positions, ordered by the ``reach`` symbols that begin there.
    Suffixes that agree so far stand together, in any order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    # Small types, as every level of names keeps these arrays while it waits for the next.
    s = np.append(symbols.astype(np.int32) + np.int32(1), np.zeros(3, np.int32))
    # The positions 3k + 1 may hold n, whose name ends the first half of the names.
    sampled = np.append(np.arange(1, n + 1, 3), np.arange(2, n, 3))
    names = np.unique(joined(joined(s[sampled], s[sampled + 1]), s[sampled + 2]), return_inverse=True)[1].astype(np.int32)
    if reach > 3 and names.max() + 1 < len(names):
        ordered = sampled[suffix_order(names, -(-reach // 3))]
    else:
        ordered = sampled[np.argsort(names, kind="stable")]
    rank = np.zeros(n + 3, np.int32)
    rank[ordered] = np.arange(1, len(ordered) + 1)

    rest = np.arange(0, n, 3)
    at = np.append(rest, np.arange(1, n + 1, 3))
    near = joined(s[at], rank[at + 1])
    at = np.append(rest, np.arange(2, n, 3))
    far = joined(joined(s[at], s[at + 1]), rank[at + 2])
    by_near = np.argsort(near[: len(rest)], kind="stable")
    smaller = np.searchsorted(np.sort(near[len(rest) :]), near[by_near])
    smaller += np.searchsorted(np.sort(far[len(rest) :]), far[by_near])
    merged = np.insert(ordered, smaller, rest[by_near])
    return merged[merged < n]


def recurring(data: np.ndarray, ordered: np.ndarray, length: int) -> np.ndarray:
    """Those of the ``ordered`` positions, ascending, whose ``length`` bytes
    equal the ones of a neighbour in the order."""
    width = next(w for w in (8, 4, 2, 1) if w <= length)
    words = np.ndarray(max(len(data) - width + 1, 0), f"u{width}", np.ascontiguousarray(data), strides=(1,)).copy()
    left, right = ordered[:-1], ordered[1:]
    for k in [*range(0, length - width, width), length - width]:
        same = words[left + k] == words[right + k]
        left, right = left[same], right[same]
    found = np.zeros(len(data), bool)
    found[left] = found[right] = True
    return np.flatnonzero(found)
