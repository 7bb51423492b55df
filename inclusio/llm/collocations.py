"""Find phrases whose words occur together far more often than apart.

Every run of words has a Rabin-Karp fingerprint: the difference of two prefix
polynomials over the text's bytes.  Tasks add up equal fingerprints and send
them on as sorted blocks, each with a pointer to a document that holds the
phrase.  Only fingerprints that turn out to be frequent are looked up in the
texts; there both hashes must agree again, and the phrase is read.

Two phrases may share a fingerprint.  Check bytes from a second hash tell them
apart, so their counts are never added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inclusio.llm.texts import LOWER, WordHash, text_slices
from inclusio.session import run_dir

#: Bytes that no phrase crosses: marks and line ends.
IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True

#: Occurrences that a task adds up before it sends them on.
HELD = 1 << 22

#: Text behind one group of fingerprints, which one task adds up.
GROUP_BYTES = 1 << 24

#: Parts among which a language's phrases are ranked first.
RANKED_PARTS = 64

ENTRY = [("fingerprint", np.uint64), ("check", np.uint16), ("n", np.uint32), ("place", np.uint32)]
KEY = ["fingerprint", "check"]
BLOCKS = "size int, part int, entries binary"


class Runs:
    """The words of a slice of documents, and fingerprints of runs of them.
    Only one space is left between words."""

    def __init__(self, hashes: tuple[WordHash, WordHash], data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        data = np.insert(LOWER[data], offsets[1:], 10)
        data[data == 9] = 32
        kept = np.ones(len(data), bool)
        kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
        moved = np.concatenate([[0], np.cumsum(kept)])
        self.data = data = data[kept]
        breaks = IS_BREAK[data]
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~breaks & (data != 32)
        change = np.diff(inside)
        self.start, self.end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        self.piece = np.cumsum(breaks)[self.start] if len(data) else self.start
        first = np.searchsorted(self.start, moved[offsets + np.arange(len(offsets))])
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        self.seeds = seeds
        self.hash, second = hashes
        self.sums = self.hash.sums(data)
        self.word_check = second.of(second.sums(data), self.start, self.end)

    def of_size(self, size: int) -> np.ndarray:
        """First words of the runs of ``size`` words that no break cuts."""
        if size < 2:
            return np.arange(len(self.start))
        return np.flatnonzero(self.piece[size - 1 :] == self.piece[: 1 - size])

    def keys(self, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints and check bytes of runs, different in each language.
        The run without words stands for the language itself."""
        seed = self.seeds[self.doc[first]]
        if not size:
            return seed, np.zeros(len(first), np.uint16)
        check = np.zeros(len(first), np.uint64)
        for k in range(size):
            check = check * np.uint64(0x9E3779B97F4A7C15) + self.word_check[first + k]
        return self.hash.of(self.sums, self.start[first], self.end[first + size - 1]) ^ seed, (check >> np.uint64(48)).astype(np.uint16)


def _hashes() -> tuple[WordHash, WordHash]:
    first, second = WordHash(), WordHash()
    second.values = np.random.default_rng(8).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    return first, second


def added_up(fingerprint: np.ndarray, check: np.ndarray, n: np.ndarray | None, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries with equal fingerprint and check bytes as one, in order of the
    fingerprint: counts added up (1 each if not given), and the first place."""
    order = np.argsort(fingerprint)
    f, c = fingerprint[order], check[order]
    same = f[1:] == f[:-1]
    if (same & (c[1:] != c[:-1])).any():
        order = np.lexsort((check, fingerprint))
        f, c = fingerprint[order], check[order]
        same = (f[1:] == f[:-1]) & (c[1:] == c[:-1])
    begin = np.flatnonzero(np.concatenate([np.ones(min(len(f), 1), bool), ~same]))
    total = np.diff(begin, append=len(f)) if n is None else np.add.reduceat(n[order].astype(np.int64), begin)
    return f[begin], c[begin], total, np.minimum.reduceat(place[order], begin)


def packed(entries: tuple[np.ndarray, ...]) -> bytes:
    """Sorted entries as bytes: the gaps between fingerprints, then the other
    columns, each column's highest bytes first, which are mostly zero."""
    f, *rest = entries
    columns = [np.diff(f, prepend=np.uint64(0)), *rest]
    return b"".join(np.ascontiguousarray(c.astype(t)).view(np.uint8).reshape(len(f), -1).T.tobytes() for c, (_, t) in zip(columns, ENTRY))


def unpacked(data) -> list[np.ndarray]:
    sizes = [np.dtype(t).itemsize for _, t in ENTRY]
    n, at, out = len(data) // sum(sizes), 0, []
    for size, (_, t) in zip(sizes, ENTRY):
        planes = np.frombuffer(data, np.uint8, n * size, at).reshape(size, n)
        out.append(np.ascontiguousarray(planes.T).view(t).ravel())
        at += n * size
    out[0] = np.cumsum(out[0], dtype=np.uint64)
    return out


def blocks(size: int, entries: tuple[np.ndarray, ...], groups: int):
    """Sorted entries of runs of one size, as one row for each of ``groups``
    equal ranges of fingerprints."""
    width = -(-(1 << 64) // groups)
    edges = np.array([g * width for g in range(1, groups)], np.uint64)
    cuts = [0, *np.searchsorted(entries[0], edges), len(entries[0])]
    for g, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if i < j:
            data = packed(tuple(e[i:j] for e in entries))
            yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([g], pa.int32()), pa.array([data], pa.binary())], ["size", "part", "entries"])


def _count(longest: int, groups: int):
    def added(held):
        for size, parts in enumerate(held):
            f, c, place = map(np.concatenate, zip(*parts))
            yield from blocks(size, added_up(f, c, None, place), groups)

    def run(batches):
        hashes = _hashes()
        held, n = [[] for _ in range(longest + 1)], 0
        for batch in batches:
            seeds, places = (batch.column(c).to_numpy() for c in ("seed", "place"))
            for i, j, data, offsets in text_slices(batch.column("text")):
                runs = Runs(hashes, data, offsets, seeds[i:j].view(np.uint64))
                for size in range(longest + 1):
                    first = runs.of_size(size)
                    held[size].append((*runs.keys(first, size), places[i:j][runs.doc[first]].astype(np.uint32)))
                    n += len(first)
                if n > HELD:
                    yield from added(held)
                    held, n = [[] for _ in range(longest + 1)], 0
        if n:
            yield from added(held)

    return run


def frequent_entries(counted: DataFrame, min_count: int) -> DataFrame:
    """Add up the rows of :func:`blocks` from all tasks.  Entries that occur
    ``min_count`` times or more stay."""

    def run(group: pa.Table) -> pa.Table:
        f, c, n, place = added_up(*map(np.concatenate, zip(*(unpacked(b.as_buffer()) for b in group.column("entries").combine_chunks()))))
        kept = n >= min_count
        size = np.full(kept.sum(), group.column("size")[0].as_py(), np.int32)
        return pa.table({"size": size, "fingerprint": f[kept].view(np.int64), "check": c[kept].astype(np.int32), "n": n[kept], "place": place[kept].astype(np.int64)})

    return counted.groupBy("size", "part").applyInArrow(run, "size int, fingerprint long, check int, n long, place long")


CUTS = "lang string, phrase string, size int, seed long, fingerprint long, check int, a long, k int, left_fingerprint long, left_check int, right_fingerprint long, right_check int"


def _read(longest: int):
    """Look wanted fingerprints up in their documents.  Gives one row for each
    place at which a phrase can be cut in two."""

    def run(batches):
        hashes = _hashes()
        for batch in batches:
            seeds, wanted = batch.column("seed").to_numpy(), batch.column("wanted")
            for i, j, data, offsets in text_slices(batch.column("text")):
                runs = Runs(hashes, data, offsets, seeds[i:j].view(np.uint64))
                entries = wanted.slice(i, j - i).flatten()
                f, c, a = (entries.field(k).to_numpy() for k in range(3))
                order = np.argsort(f.view(np.uint64))
                f, c, a = f.view(np.uint64)[order], c[order].astype(np.uint16), a[order]
                for size in range(2, longest + 1):
                    first = runs.of_size(size)
                    fingerprint, check = runs.keys(first, size)
                    at = np.minimum(np.searchsorted(f, fingerprint), len(f) - 1)
                    near = np.flatnonzero(f[at] == fingerprint)
                    # Of wanted phrases that share a fingerprint, take the one with these check bytes.
                    while len(near):
                        hit = near[c[at[near]] == check[near]]
                        _, one = np.unique(at[hit], return_index=True)
                        yield from cuts(batch, i, runs, size, first[hit[one]], fingerprint[hit[one]], check[hit[one]], a[at[hit[one]]])
                        near = near[(c[at[near]] != check[near]) & (at[near] + 1 < len(f))]
                        at[near] += 1
                        near = near[f[at[near]] == fingerprint[near]]

    def cuts(batch, i, runs, size, first, fingerprint, check, a):
        if not len(first):
            return
        text = runs.data.tobytes()
        phrases = pa.array([text[s:e] for s, e in zip(runs.start[first].tolist(), runs.end[first + size - 1].tolist())], pa.binary()).cast(pa.string())
        langs = batch.column("lang").take(pa.array(i + runs.doc[first]))
        for k in range(1, size):
            sides = [*runs.keys(first, k), *runs.keys(first + k, size - k)]
            numbers = [np.full(len(first), size, np.int32), runs.seeds[runs.doc[first]], fingerprint, check, a, np.full(len(first), k, np.int32), *sides]
            signed = [x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int32) if x.dtype == np.uint16 else x for x in numbers]
            yield pa.RecordBatch.from_arrays([langs, phrases, *map(pa.array, signed)], [c.split()[0] for c in CUTS.split(", ")])

    return run


def _renamed(frequent: DataFrame, side: str, count: str) -> DataFrame:
    return frequent.select(*(F.col(c).alias(f"{side}_{c}") for c in KEY), F.col("n").alias(count))


def _score() -> Column:
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    # Whole-number division: the products may pass 64 bits.
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"]), exact["l"] * exact["r"])


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words belong together.

    Texts are lower-cased (A-Z) and cut at marks and line ends; phrases are
    runs of 2 to ``longest`` words inside a piece that occur ``min_count`` times
    or more in ``lang``.  Cut in two, a phrase that occurs ``a`` times has parts
    that occur ``l`` and ``r`` times, and scores a million times a*a/(l*r),
    rounded down; its weakest cut counts (of equal ones the first).  A phrase is
    left out if a longer one that holds it occurs at least ``covered_percent``
    percent as often.

    One row per phrase: ``lang`` (null: ``und``), ``rank`` from 1 by score, then
    count, then the phrase's bytes; ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words in the language) and ``score``.  Null and empty texts hold no words;
    repeated rows count each time; other columns are ignored; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    text, lang = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    # A document's place is part of its hash: others may share it.
    place = F.xxhash64("doc_id", "text").bitwiseAND(0xFFFFFFFF)
    texts = docs.select(text.alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("seed"), place.alias("place"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    frequent_path, cuts_path = run_dir(spark, "frequent-phrases"), run_dir(spark, "phrase-cuts")
    counted = texts.select("text", "seed", "place").mapInArrow(_count(longest, size // GROUP_BYTES + 1), BLOCKS)
    frequent_entries(counted, min_count).write.parquet(frequent_path)
    frequent = spark.read.parquet(frequent_path)

    wanted = frequent.where("size > 1").groupBy("place").agg(F.collect_list(F.struct(*KEY, "n")).alias("wanted"))
    texts.join(wanted, "place").select("text", "lang", "seed", "wanted").mapInArrow(_read(longest), CUTS).write.parquet(cuts_path)
    cuts = spark.read.parquet(cuts_path)

    # Of all longer phrases, those with one more word occur most often.
    longer = cuts.where("size > 2").select(F.explode(F.array(
        F.when(F.col("k") == F.col("size") - 1, F.struct(F.col("left_fingerprint").alias("fingerprint"), F.col("left_check").alias("check"), "a")),
        F.when(F.col("k") == 1, F.struct(F.col("right_fingerprint").alias("fingerprint"), F.col("right_check").alias("check"), "a")),
    )).alias("part")).where("part is not null").select("part.*")
    longer = longer.groupBy(*KEY).agg(F.max("a").alias("in_longer"))
    words = frequent.where("size = 0").select(F.col("fingerprint").alias("seed"), F.col("n"))
    scored = (
        cuts.join(_renamed(frequent, "left", "l"), ["left_fingerprint", "left_check"])
        .join(_renamed(frequent, "right", "r"), ["right_fingerprint", "right_check"])
        .withColumn("score", _score())
        # Documents stored twice give their phrases twice.
        .groupBy("lang", "seed", "phrase", *KEY, "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .join(longer, KEY, "left")
        .where(F.col("in_longer").isNull() | (100 * F.col("in_longer") < covered_percent * F.col("a")))
        .join(words, "seed")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod("fingerprint", F.lit(RANKED_PARTS)).alias("part"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
