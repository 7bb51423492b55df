"""Document fingerprints from content-defined chunks.

A gear hash over the last 16 bytes decides where a text is cut, so an edit
moves only the cuts near it.  Cutting is normalised: a strict rule up to the
usual chunk size, a looser one after it.  The fingerprint is the set of chunk
digests, each with its chunk's length, and likeness is the share of text in
common chunks.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from inclusio.llm.texts import WordHash, text_slices

#: Chunk sizes in bytes.  The window of the gear hash fits into the smallest
#: chunk; the largest fits into one byte.
SMALLEST, USUAL, LARGEST = 16, 48, 255

#: Bits of the gear hash that are 0 at a cut, before and after the usual size.
STRICT, LOOSE = np.uint16(0b1111110000000000), np.uint16(0b1111000000000000)

#: Hexadecimal digits of a chunk in a fingerprint: eight of its digest, two of its length.
CHUNK_DIGITS = 10


def cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks end, and how many chunks each text has."""
    gear = np.random.default_rng(5).integers(0, 1 << 16, 256, dtype=np.uint16)[data]
    for width in (1, 2, 4, 8):
        gear[width:] += gear[:-width] << np.uint16(width)
    strict = (np.flatnonzero((gear & STRICT) == 0) + 1).tolist()
    loose = (np.flatnonzero((gear & LOOSE) == 0) + 1).tolist()
    strict.append(len(data) + LARGEST)
    loose.append(len(data) + LARGEST)
    out, counts = [], []
    for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        before = len(out)
        while at < end:
            cut = strict[bisect_left(strict, at + SMALLEST)]
            if cut > at + USUAL:
                cut = min(loose[bisect_left(loose, at + USUAL)], at + LARGEST)
            at = min(cut, end)
            out.append(at)
        counts.append(len(out) - before)
    return np.array(out, np.int64), np.array(counts, np.int64)


def chunk_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted digests of each text's distinct chunks, with the length in the
    lowest eight bits."""
    hasher, sets = WordHash(), []
    for _, _, data, offsets in text_slices(column):
        end, counts = cuts(data, offsets)
        start = np.concatenate([[0], end[:-1]]) if len(end) else end
        digest = hasher.of(hasher.sums(data), start, end)
        values = (digest >> np.uint64(32)) << np.uint64(8) | (end - start).astype(np.uint64)
        first = np.concatenate([[0], np.cumsum(counts)])
        sets += [np.unique(values[a:b]) for a, b in zip(first, first[1:])]
    return sets


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text: ten hexadecimal digits per distinct
    chunk, in order of the digests.  An empty or null text has none: ``""``."""

    def run(column: pa.Array) -> pa.Array:
        tails = (np.ascontiguousarray(s.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:]) for s in chunk_sets(column))
        return pa.array([t.tobytes().hex() for t in tails], pa.string())

    return F.arrow_udf(run, "string")(text)


def containment(one: Column, other: Column) -> Column:
    """Bytes in chunks that two fingerprints share, over the bytes of the one
    with fewer: 0 to 1, and 1 for two empty texts."""

    def values(print_: str) -> np.ndarray:
        raw = np.frombuffer(bytes.fromhex(print_ or ""), np.uint8).reshape(-1, CHUNK_DIGITS // 2)
        out = np.zeros((len(raw), 8), np.uint8)
        out[:, 3:] = raw
        return out.view(">u8").ravel().astype(np.uint64)

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            x, y = values(x), values(y)
            size = lambda v: int((v & np.uint64(255)).sum())
            least = min(size(x), size(y))
            out.append(size(np.intersect1d(x, y, assume_unique=True)) / least if least else float(len(x) == len(y)))
        return pa.array(out, pa.float64())

    return F.arrow_udf(run, "double")(one, other)
