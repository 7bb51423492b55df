"""Pack documents into fixed-length token sequences along a Hilbert curve.

A document's token counts are hashed into buckets and projected to four
dimensions.  Its cell on a Hilbert curve through that space is its sort key,
so documents with similar words lie next to each other.  The documents of each
stretch of the curve are then laid end to end and cut every ``length`` tokens.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from inclusio.llm.texts import keyed_texts, text_slices
from inclusio.session import run_dir

DIMENSIONS = 4
CURVE_BITS = 15
BUCKETS = 4096

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

#: Marks that end words.  They have tokens of their own.
ENDING_MARKS = ".,;:!?%&*$#|"

PIECES = "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of integer cells, one row each, with
    ``bits`` bits per dimension."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_keys(ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents from their token ids; ``begin`` holds where
    each document's ids start, and no document is without ids."""
    projection = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS), np.float32)
    bucket = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    sums = np.add.reduceat(projection[bucket], begin[:-1], axis=0)
    place = np.arctan(6 * sums / np.diff(begin)[:, None]) / np.pi + 0.5
    return hilbert_keys((place * (2**CURVE_BITS - 1)).astype(np.int64), CURVE_BITS)


class WordIds:
    """Token ids of texts from remembered ids of their words, as bytes.

    This holds for tokenizers that drop white space, lower-case, and keep the
    marks after a word apart from it; :meth:`fits` tries that out.
    """

    def __init__(self, tokenizer, width: str):
        self.tokenizer, self.width = tokenizer, width
        # Python workers serve many tasks; what they know is kept between them.
        kept = sys.__dict__.setdefault("_word_ids", {})
        self.known: dict[str, bytes] = kept.setdefault((tokenizer.to_str(), width), {"": b""})

    def encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, self.width).tobytes() for f in found]

    def fits(self) -> bool:
        sample = "One tWo,\nthree!! (four) five.%% Six"
        return self.of([sample]) == self.encoded([sample])

    def of(self, texts: list[str]) -> list[bytes]:
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.known[""] = b""
        new = list(set().union(*parts).difference(self.known))
        split = []
        for word in new:
            stem = word.rstrip(ENDING_MARKS)
            plain = stem.isascii() and stem.isalpha()
            split.append((stem.lower(), word[len(stem) :]) if plain else (word, ""))
        needed = list({x for pair in split for x in pair}.difference(self.known))
        for i in range(0, len(needed), 20_000):
            self.known.update(zip(needed[i : i + 20_000], self.encoded(needed[i : i + 20_000])))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, (stem, marks) in zip(new, split))
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]


def _tokenise(tokenizer_json: str, end_id: int, width: str):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        words = WordIds(Tokenizer.from_str(tokenizer_json), width)
        encode = words.of if words.fits() else words.encoded
        end = np.array([end_id], width).tobytes()
        for batch in batches:
            column = batch.column("text")
            for i, j, _, _ in text_slices(column):
                ids = [x + end for x in encode(column.slice(i, j - i).to_pylist())]
                begin = np.cumsum([0, *map(len, ids)]) // np.dtype(width).itemsize
                keys = curve_keys(np.frombuffer(b"".join(ids), width), begin)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(keys, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "curve_key", "tokens"]
                )

    return run


def _cut(length: int, width: str):
    def run(batches):
        base = TaskContext.get().partitionId() << 32
        at = 0  # tokens laid down so far in this stretch of the curve
        for batch in batches:
            rows, start, size, whole, sequence, offset, ids = [], [], [], [], [], [], []
            for i, tokens in enumerate(batch.column("tokens")):
                values = np.frombuffer(tokens.as_buffer(), width).astype("<u4")
                done = 0
                while done < len(values):
                    n = min(len(values) - done, length - at % length)
                    for column, value in zip((rows, start, size, whole, sequence, offset, ids), (i, done, n, len(values), base + at // length, at % length, values[done : done + n].tobytes())):
                        column.append(value)
                    done, at = done + n, at + n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, size, whole, sequence, offset)), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence)
    and ``ids`` (little-endian unsigned 32-bit).  Every document ends with
    ``end_id``, so a null or empty text is one token long.  Each task leaves at
    most one sequence short.  Rows that share a ``doc_id`` are packed one by
    one; columns other than ``doc_id`` and ``text`` are ignored; an empty table
    gives no rows.

    The tokens are written to the shared folder first: sorting by range reads
    its input twice, and tokenising is the costly step.
    """
    spark = docs.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True), end_id + 1)
    width = "<u2" if largest <= 1 << 16 else "<u4"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    path = run_dir(spark, "tokens")
    keyed_texts(docs).mapInArrow(_tokenise(tokenizer_json, end_id, width), f"doc_id {id_type}, curve_key long, tokens binary").write.option("compression", "zstd").parquet(path)
    ordered = spark.read.parquet(path).repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id", "tokens")
    return ordered.mapInArrow(_cut(length, width), PIECES.format(id=id_type))
