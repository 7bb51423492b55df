"""Find benchmark passages inside documents.

Every document is read in windows of an item's own size.  A window's SimHash is
the sign, bit by bit, of the summed hashes of its five-word shingles, so running
sums give all windows at once.  Items whose own fingerprint lies within RADIUS
bits of a window's are found by blocks: two fingerprints that differ in so few
bits agree in all but a few bits of at least one byte.  A weighted count of the
shingles that a window shares with the item then decides.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inclusio.llm.texts import IS_LETTER, WordHash, keyed_texts, shingles, text_slices, words_of

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

#: Bits in which the fingerprints of an item and of a window that holds 0.8 of it
#: may differ.  About 9 to 13 are expected, with a deviation of about 3.
RADIUS = 26
BYTES = 8

#: Windows that are worked on at once.
WINDOWS = 1 << 12

#: Items that one pass over the documents looks for, on average.
ITEMS_A_PASS = 2_000

MATCHES = "array<struct<item: int, start_word: int, distance: int, similarity: double>>"


def _signed(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A row per hash: its weight for each bit that is set, minus it for others."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
    return np.where(bits, weights[:, None], -weights[:, None])


def _signs(sums: np.ndarray) -> np.ndarray:
    """Fingerprints, as rows of bytes, of rows of sums."""
    return np.packbits(sums > 0, axis=1, bitorder="little")


class SizeClass:
    """Fingerprints of the items of one size, found by blocks."""

    def __init__(self, items: np.ndarray, prints: np.ndarray, least: float):
        self.items, self.prints, self.least = items, prints, least
        every = np.arange(256, dtype=np.uint8)
        # For each byte and value, the items that differ from it in few enough bits.
        self.close = [np.bitwise_count(every[:, None] ^ prints[None, :, k]) <= RADIUS // BYTES for k in range(BYTES)]

    def near(self, prints: np.ndarray) -> np.ndarray:
        """Items within RADIUS of any of the fingerprints."""
        prints = np.unique(prints, axis=0)
        window, item = np.nonzero(np.logical_or.reduce([close[prints[:, k]] for k, close in enumerate(self.close)]))
        distance = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
        return self.items[np.unique(item[distance <= RADIUS])]


class ItemIndex:
    """Shingles and fingerprints of benchmark items."""

    def __init__(self, texts: list[str]):
        self.hash = WordHash()
        found, first = self.shingled(pa.array(texts, pa.string()))
        self.items = [Counter(found[a:b].tolist()) for a, b in zip(first, first[1:])]
        self.sizes = np.diff(first)
        held = Counter(s for item in self.items for s in item)
        self.weight = {s: 1 / n for s, n in held.items()}
        self.total = [sum(n * self.weight[s] for s, n in item.items()) for item in self.items]
        self.known = np.array(sorted(held), np.uint64)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        self.own = [found[a:b] for a, b in zip(first, first[1:])]
        self.shares = np.array([self.weight[s] for s in self.known.tolist()])
        # With roots as weights, the angle between two sums follows from the weight they
        # share.  Whole numbers keep sums exact, so that equal windows have equal bits.
        self.roots = np.round(np.sqrt(self.shares) * (1 << 20)).astype(np.int64)
        self.prints = np.array([self.fingerprint(own) for own in self.own], np.uint8).reshape(-1, BYTES)
        total = np.array(self.total)
        self.classes = {int(n): SizeClass(of, self.prints[of], total[of].min()) for n in np.unique(self.sizes) if n for of in [np.flatnonzero(self.sizes == n)]}

    def fingerprint(self, found: np.ndarray) -> np.ndarray:
        """Shingles of no item have no weight."""
        found = found[self.hits(found)]
        return _signs(_signed(found, self.roots[np.searchsorted(self.known, found)]).sum(axis=0, keepdims=True))[0]

    def candidates(self, found: np.ndarray, hits: np.ndarray) -> list[int]:
        """Items whose fingerprint is near that of a window of their size."""
        known = np.searchsorted(self.known, found[hits])
        held = np.concatenate([[0], np.cumsum(self.shares[known])])
        out = []
        for size, items in self.classes.items():
            enough = MIN_SIMILARITY * items.least - 1e-6
            if held[-1] < enough:
                continue
            # What a window holds only changes where a known shingle enters or leaves.
            starts = np.unique(np.clip(np.concatenate([hits - size + 1, hits]), 0, max(0, len(found) - size)))
            first, last = np.searchsorted(hits, starts), np.searchsorted(hits, starts + size)
            use = held[last] - held[first] >= enough
            first, last = first[use], last[use]
            for i in range(0, len(first), WINDOWS):
                a, b = first[i : i + WINDOWS], last[i : i + WINDOWS]
                part = slice(a[0], b[-1])
                sums = np.zeros((b[-1] - a[0] + 1, 8 * BYTES), np.int64)
                np.cumsum(_signed(found[hits[part]], self.roots[known[part]]), axis=0, out=sums[1:])
                out.append(items.near(_signs(sums[b - a[0]] - sums[a - a[0]])))
        return np.unique(np.concatenate(out)).tolist() if out else []

    def shingled(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes of all texts of a column, and where each text's begin."""
        out, first = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in text_slices(column):
            words = words_of(data, offsets, IS_LETTER)
            sums = self.hash.sums(words.data)
            found, begin = shingles(self.hash.of(sums, words.start, words.end), words.first, SHINGLE_WORDS)
            first.append(begin[1:] + first[-1][-1])
            out.append(found)
        return np.concatenate(out), np.concatenate(first)

    def hits(self, found: np.ndarray) -> np.ndarray:
        """Where shingles of any item stand."""
        at = np.flatnonzero(self.seen[(found & np.uint64((1 << 20) - 1)).astype(np.int64)])
        place = np.searchsorted(self.known, found[at])
        return at[self.known[np.minimum(place, len(self.known) - 1)] == found[at]] if len(at) else at

    def best_window(self, item: int, places: list[tuple[int, int]], n: int) -> int:
        """Start of the window that shares most with an item, of all windows in
        ``n`` shingles.  ``places`` are the item's shingles there, in order."""
        size, wanted = int(self.sizes[item]), self.items[item]
        last = max(0, n - size)
        changes = sorted([(max(0, at - size + 1), 1, s) for at, s in places] + [(at + 1, -1, s) for at, s in places])
        held, shared, best, span = Counter(), 0.0, 0.0, (0, 0)
        for i, (start, step, s) in enumerate(changes):
            if start > last:
                break
            held[s] += step
            # Copies beyond the item's own number do not count.
            if held[s] + (step < 0) <= wanted[s]:
                shared += step * self.weight[s]
            following = changes[i + 1][0] if i + 1 < len(changes) else last + 1
            if following > start and shared > best + 1e-9:
                best, span = shared, (start, min(following - 1, last))
        # Several windows may share as much: take the one where the first shingle stands as in the item.
        at, s = next((at, s) for at, s in places if at >= span[1])
        place = int(np.flatnonzero(self.own[item] == np.uint64(s))[0])
        return max(span[0], min(at - place, span[1]))

    def matches(self, found: np.ndarray, hits: np.ndarray) -> list[dict]:
        """Best window per item in one document's shingles."""
        near = self.candidates(found, hits)
        if not near:
            return []
        places = list(zip(hits.tolist(), found[hits].tolist()))
        times = Counter(s for _, s in places)
        out = []
        limit = MIN_SIMILARITY - 1e-9
        for item in near:
            # The whole document may hold too little of the item.
            if sum(min(n, times[s]) * self.weight[s] for s, n in self.items[item].items() if s in times) < limit * self.total[item]:
                continue
            start = self.best_window(item, [p for p in places if p[1] in self.items[item]], len(found))
            own = found[start : start + self.sizes[item]]
            held = Counter(own.tolist())
            similarity = sum(min(n, held[s]) * self.weight[s] for s, n in self.items[item].items() if s in held) / self.total[item]
            if similarity >= limit:
                out.append({"item": item, "start_word": start, "distance": int(np.bitwise_count(self.prints[item] ^ self.fingerprint(own)).sum()), "similarity": similarity})
        return out


def _finder(texts: list[str]):
    made = []

    def find(column: pa.Array) -> pa.Array:
        if not made:
            made.append(ItemIndex(texts))
        index, out = made[0], []
        for i, j, _, _ in text_slices(column):
            found, first = index.shingled(column.slice(i, j - i))
            hits = index.hits(found)
            of_doc = np.searchsorted(hits, first)
            out += [index.matches(found[a:b], hits[c:d] - a) if d > c else [] for a, b, c, d in zip(first, first[1:], of_doc, of_doc[1:])]
        kind = pa.struct([("item", pa.int32()), ("start_word", pa.int32()), ("distance", pa.int32()), ("similarity", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return F.arrow_udf(find, MATCHES)


def passes(benchmark: DataFrame) -> list[tuple[list, Column]]:
    """Benchmark items in blocks of a bounded size, each with an expression
    over ``text`` that gives its matches.  The items are the query set: a large
    benchmark takes more passes over the documents, not more memory."""
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("string").alias("text")).distinct()
    n = max(1, ceil(items.count() / ITEMS_A_PASS))
    out = []
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).orderBy("item_id", "text").collect()
        if rows:
            out.append(([r.item_id for r in rows], _finder([r.text for r in rows])(F.coalesce(F.col("text").cast("string"), F.lit("")))))
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``,
    ``item_id``, ``start_word``, ``distance`` (bits) and ``similarity``, the
    share of the item's shingle weight that its best window holds.

    Case and punctuation do not count.  A shingle that several items share
    weighs less.  Items under five words are too short to tell and never match;
    null texts hold nothing; either table may be empty.
    """
    found = [
        keyed_texts(docs)
        .select("doc_id", F.explode(matches).alias("m"))
        .select("doc_id", F.element_at(F.array(*map(F.lit, ids)), F.col("m.item") + 1).alias("item_id"), "m.start_word", "m.distance", "m.similarity")
        for ids, matches in passes(benchmark)
    ]
    if not found:
        none = F.lit(None).cast(benchmark.schema["item_id"].dataType)
        return docs.limit(0).select("doc_id", none.alias("item_id"), F.lit(0).alias("start_word"), F.lit(0).alias("distance"), F.lit(0.0).alias("similarity"))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    for _, matches in passes(benchmark):
        docs = docs.where(F.size(matches) == 0)
    return docs
