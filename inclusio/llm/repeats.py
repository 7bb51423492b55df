"""Remove long passages that occur more than once in a corpus.

Suffixes are sorted by the difference-cover method and neighbours in that
order compared.  A sort of all suffixes of a corpus would move many times its
size, so those that need no sort are settled first.  Every string of ``length``
bytes holds a marked position: the place of its smallest hash of a short run of
bytes.  Equal strings have it at the same offset, so they share the run.  One
row per marked position, about one per 70 bytes, names the stretch of strings
around it.  Runs that occur once have no repeats, and stretches that occur
twice are repeats as a whole.  The stretches of all other runs are spread over
the cluster by their run, and the suffixes that meet are sorted there.  Runs with
very many stretches, such as a line of boilerplate, would not fit one task: their
strings are spread by their own hashes and counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inclusio.llm.suffixes import recurring, suffix_order
from inclusio.llm.texts import WordHash, keyed_texts, text_slices
from inclusio.session import run_dir

#: Most stretches of a run that are sorted in one task.
GROUP_STRETCHES = 20_000

#: Bytes of stretches that are sorted together; the sort takes some 100 times as much memory.
MERGED_BYTES = 1 << 20

_PLACE = np.uint64((1 << 28) - 1)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, hasher: WordHash) -> tuple[np.ndarray, ...]:
    """First and last start of the strings that share a sampled position, the
    hash of its run and the hash of the whole stretch."""
    run = max(length // 6, 1)
    span, n = length - run + 1, len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = hasher.sums(data)
    at = np.arange(n - run + 1)
    hashes = hasher.of(sums, at, at + run)
    # Ties go to the first place.
    least, width = (hashes & ~_PLACE) | at.astype(np.uint64), 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    starts = n - length + 1
    place = (np.minimum(least[:starts], least[span - width :][:starts]) & _PLACE).astype(np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(doc[:starts] == doc[length - 1 :])
    place = place[start]
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)
    new = np.flatnonzero(new)
    first, last = start[new], start[np.append(new[1:], len(start)) - 1] if len(start) else start
    return first, last, hashes[place[new]], hasher.of(sums, first, last + length)


def _named(length: int):
    def run(batches):
        hasher = WordHash()
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for i, _, data, offsets in text_slices(batch.column("text")):
                first, last, sampled, name = stretches(data, offsets, length, hasher)
                doc = np.searchsorted(offsets, first, "right") - 1
                columns = (rows[i + doc], (first - offsets[doc]).astype(np.int32), (last - first).astype(np.int32), sampled.view(np.int64), name.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "more", "sampled", "name"])

    return run


def _laid_out(table: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """Bytes of all stretches, where each begins, and whether a string begins at
    a byte: where ``length`` bytes of its stretch are left."""
    text = table["stretch"].combine_chunks().cast(pa.large_binary())
    data = np.frombuffer(text.buffers()[2], np.uint8)
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    begins = np.ones(len(data), bool)
    begins[(offsets[1:, None] - np.arange(1, length)).ravel()] = False
    return data, offsets, begins


def _strings(length: int):
    """Place and hash of every string of the stretches."""

    def run(batches):
        hasher = WordHash()
        for batch in batches:
            for i in range(0, len(batch), 5_000):
                part = batch.slice(i, 5_000)
                data, offsets, begins = _laid_out(pa.Table.from_batches([part]), length)
                at = np.flatnonzero(begins)
                owner = np.searchsorted(offsets, at, "right") - 1
                start = (part["start"].to_numpy()[owner] + at - offsets[owner]).astype(np.int32)
                columns = (part["row"].to_numpy()[owner], start, hasher.of(hasher.sums(data), at, at + length).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "string"])

    return run


def _merged(length: int):
    """Strings that occur twice among the stretches of one sampled run.  The
    rows come ordered by run."""

    def compare(table: pa.Table):
        data, offsets, begins = _laid_out(table, length)
        ordered = suffix_order(data, length)
        at = recurring(data, ordered[begins[ordered]], length)
        row = np.searchsorted(offsets, at, "right") - 1
        new = np.ones(len(at), bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
        new = np.flatnonzero(new)
        size = np.diff(np.append(new, len(at)))
        row, at = row[new], at[new]
        columns = (table["row"].to_numpy()[row], (table["start"].to_numpy()[row] + at - offsets[row]).astype(np.int32), (size - 1).astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "more"])

    def run(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < MERGED_BYTES:
                continue
            table = pa.Table.from_batches(held)
            keys = table["sampled"].to_numpy()
            whole = int(np.argmax(keys == keys[-1]))  # where the last, perhaps unfinished, run begins
            if whole:
                yield compare(table.slice(0, whole))
            held = table.slice(whole).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def unsettled(by_name: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One stretch of each name, for runs whose stretches may share strings: those
    of runs that fit a task, and those of all larger runs."""
    runs = by_name.groupBy("sampled").agg(F.count("*").alias("names"), F.min("n").alias("least")).where("names > 1 and least = 1")
    found = by_name.join(runs, "sampled").select("one.*", "sampled", "names")
    return tuple(found.where(fits).drop("names") for fits in (F.col("names") <= GROUP_STRETCHES, F.col("names") > GROUP_STRETCHES))


def repeated(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``start`` and ``more``: the strings of ``length`` bytes that begin
    at ``start`` and the ``more`` bytes after it also begin elsewhere.

    ``texts`` has ``text`` and ``row``, a hash that only equal rows share.
    """
    spark = texts.sparkSession
    path = run_dir(spark, "stretches")
    texts.mapInArrow(_named(length), "row long, start int, more int, sampled long, name long").write.option("compression", "zstd").parquet(path)
    named = spark.read.parquet(path)
    by_name = named.groupBy("sampled", "name").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "more")).alias("one"))
    known = run_dir(spark, "names")
    by_name.write.option("compression", "zstd").parquet(known)
    by_name = spark.read.parquet(known)
    twice = by_name.where("n > 1").select("sampled", "name")
    whole = named.join(twice, ["sampled", "name"], "left_semi").select("row", "start", "more")
    # Offsets count bytes, so the text is cut as binary.
    cut = F.expr(f"substring(cast(text as binary), start + 1, more + {length})")
    # With all columns of the texts, these joins and the last one share one shuffle of them.
    few, many = (texts.join(wanted, "row").select("doc_id", "row", "start", "sampled", cut.alias("stretch")) for wanted in unsettled(by_name))
    ordered = few.repartition("sampled").sortWithinPartitions("sampled")
    strings = many.mapInArrow(_strings(length), "row long, start int, string long")
    again = strings.groupBy("string").count().where("count > 1")
    counted = strings.join(again, "string", "left_semi").select("row", "start", F.lit(0).alias("more"))
    return whole.unionAll(ordered.mapInArrow(_merged(length), "row long, start int, more int")).unionAll(counted)


def _kept(length: int):
    def run(text: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, places in zip(text, found):
            data = np.frombuffer(value.as_buffer(), np.uint8)
            marks = np.zeros(len(data) + 1, np.int64)
            if places.is_valid:
                start, more = (places.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                np.add.at(marks, start, 1)
                np.add.at(marks, start + more + length, -1)
            gone = np.cumsum(marks)[:-1] > 0
            runs = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            out.append({"kept": data[~gone].tobytes(), "removed": [{"start": int(a), "end": int(b)} for a, b in runs]})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(span))]))

    return F.arrow_udf(run, "struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id``, ``text``, ``kept`` and ``removed`` of every whole text.

    A byte goes if it lies in a string of ``length`` bytes that begins at
    another place too, in the same text or any other; all copies go.  ``kept``
    is binary, as a cut can fall inside a character; ``removed`` lists byte
    ranges.  Null texts are read as empty, a repeated row is a copy like any
    other, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = keyed_texts(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    found = repeated(texts, length).groupBy("row").agg(F.collect_list(F.struct("start", "more")).alias("found"))
    result = texts.join(found, "row", "left").select("doc_id", "text", _kept(length)(F.col("text"), F.col("found")).alias("r"))
    return result.select("doc_id", "text", "r.kept", "r.removed")
