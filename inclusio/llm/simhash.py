"""Near-duplicate groups by SimHash, found through Golay-code keys.

The 64-bit fingerprint is split into three segments.  If two fingerprints
differ in at most two bits, some segment is equal in both while the next one
(in a circle) differs in at most one bit.  The binary Golay code places every
23-bit word within three bits of exactly one codeword; words one bit apart
always share a codeword when each is given the codewords of its neighbours
too.  So the key "equal segment, codeword of the next" joins all such pairs
and few others, and a bit count then verifies each pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inclusio.llm.components import connected
from inclusio.llm.texts import LOWER, keyed_texts
from inclusio.session import shared_dir

#: Start and width of the three fingerprint segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011

MAX_DISTANCE = 2


class Golay:
    """Nearest codewords of 23-bit words."""

    def __init__(self):
        self.remainders = np.array([self._remainder(1 << i) for i in range(23)])
        self.errors = np.zeros(2048, np.int64)
        for weight in (1, 2, 3):
            for bits in combinations(range(23), weight):
                self.errors[np.bitwise_xor.reduce(self.remainders[list(bits)])] = sum(1 << b for b in bits)

    @staticmethod
    def _remainder(x: int) -> int:
        for i in range(22, 10, -1):
            if x >> i & 1:
                x ^= GOLAY_GENERATOR << (i - 11)
        return x

    def index(self, words: np.ndarray) -> np.ndarray:
        """12-bit numbers of the codewords nearest to 23-bit words."""
        rest = np.zeros_like(words)
        for i, r in enumerate(self.remainders):
            rest ^= np.where(words >> i & 1, r, 0)
        return (words ^ self.errors[rest]) >> 11

    def near(self, words: np.ndarray) -> np.ndarray:
        """One row per word: its own index and those of all words one bit away."""
        return np.stack([self.index(words), *(self.index(words ^ (1 << i)) for i in range(23))], axis=1)


def simhash(text: bytes, size: int, hashed) -> int:
    """64-bit SimHash of a text's word shingles, each hashed by ``hashed``."""
    words = text.translate(LOWER.tobytes()).split()
    if not words:
        return 0
    size = min(size, len(words))
    counts, n = np.zeros(64, np.int64), len(words) - size + 1
    for i in range(0, n, 1 << 16):
        some = words[i : min(i + (1 << 16), n) + size - 1]
        values = np.array([hashed(b" ".join(x), 42) for x in zip(*(some[k:] for k in range(size)))], "<u8")
        counts += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _fingerprints(size: int):
    def run(batches):
        from xxhash import xxh64_intdigest

        for batch in batches:
            found = [simhash(t.as_buffer().to_pybytes(), size, xxh64_intdigest) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, 64 bits) of every whole text.

    A-Z are lower-cased; words end at white space; a shorter text is one
    shingle; a null text or one without words has fingerprint 0.
    """
    return keyed_texts(docs).mapInArrow(_fingerprints(shingle_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _keys(near: bool):
    def run(batches):
        golay = Golay()
        for batch in batches:
            column = batch.column("fingerprint")
            prints = column.to_numpy(zero_copy_only=False).view(np.uint64)
            parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
            for i, part in enumerate(parts):
                after = parts[(i + 1) % 3]
                index = np.sort(golay.near(after), axis=1) if near else golay.index(after)[:, None]
                fresh = np.ones(index.shape, bool)
                fresh[:, 1:] = index[:, 1:] != index[:, :-1]
                row, which = np.nonzero(fresh)
                yield pa.RecordBatch.from_arrays([pa.array(i << 40 | part[row] << 12 | index[row, which]), column.take(pa.array(row))], ["key", "b" if near else "a"])

    return run


def links(distinct: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``fingerprint`` values that differ in
    at most two bits.  A value has at most 2,080 such neighbours."""
    own = distinct.mapInArrow(_keys(False), "key long, a long")
    near = distinct.mapInArrow(_keys(True), "key long, b long")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    return own.join(near, (own.key == near.key) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id``
    that can be reached over links of at most two differing bits.

    Copies collapse into one fingerprint before any pairing.  Rows without
    words link like others.  Rows may repeat; each keeps its own line.  An empty
    table gives no rows, and columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected(links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
