"""Text columns as numpy arrays: word boundaries and word hashes for many
documents at once, with working memory bounded by slices of a few MB."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21

#: Bytes that separate words: the space and the controls from tab to return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII letters and digits, and all bytes of other characters.
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a slice of documents.  ``first[i]:first[i + 1]`` are the words
    of document i; ``start`` and ``end`` are positions in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def keyed_texts(docs: DataFrame, *also: str) -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and further named columns;
    all other columns are left out, so their names cannot clash."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *also)


def crc_remainder(column: Column | str, parts: int) -> Column:
    """crc32 of a value's text modulo ``parts``, for folds that do not move."""
    return F.crc32(F.col(column).cast("string").cast("binary") if isinstance(column, str) else column) % parts


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES):
    """Yield (first row, last row + 1, bytes, offsets) for runs of texts of
    about ``size`` bytes together; a longer text forms a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def words_of(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = ~IS_SPACE) -> Words:
    """Lower-cased words: runs of the bytes that ``in_word`` marks."""
    data = np.insert(LOWER[data], offsets[1:], 32)
    inside = np.empty(len(data) + 1, np.int8)
    inside[0] = 0
    inside[1:] = in_word[data]
    change = np.diff(inside)
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    return Words(data, start, end, np.searchsorted(start, offsets + np.arange(len(offsets))))


class WordHash:
    """64-bit polynomial hashes of any stretch of bytes, from running sums.
    Bytes are mapped to random odd numbers first, and the result is mixed, so
    that all bits of a hash can be used."""

    def __init__(self):
        self.values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
        self.base = 0x9E3779B97F4A7C15
        self.power = self.inverse = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.power) <= len(data):
            n = max(len(data) + 1, SLICE_BYTES + SLICE_BYTES // 4)
            steps = np.ones(n, np.uint64)
            steps[1:] = self.base
            self.power = np.multiply.accumulate(steps)
            steps[1:] = pow(self.base, -1, 2**64)
            self.inverse = np.multiply.accumulate(steps)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.power[: len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.inverse[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words inside each document, and where each
    document's runs begin.  Shorter documents have none."""
    n = len(words) - size + 1
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0:
        return np.empty(0, np.uint64), begin
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    at = np.repeat(first[:-1] - begin[:-1], counts) + np.arange(begin[-1])
    return mixed(out[at]), begin
