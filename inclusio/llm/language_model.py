"""Score texts with a probabilistic suffix tree over words.

The next word is predicted from the longest stored suffix of the words before
it.  A context of one or two words is stored if its next words diverge enough
from those of its own suffix.  The root of the tree is the plain word
frequency, so the tree only adds where context tells something, as in passages
that the corpus repeats.

All counts are exact and run over all training documents, so scores do not
depend on how the texts are stored.  The tree is a table: what it adds to a text
is a sum over the text's word strings, which are joined with it.  Tasks hold only
its most frequent strings, and a table of bits that turns most others away.
"""

from __future__ import annotations

from functools import reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inclusio.llm.collocations import BLOCKS, GROUP_BYTES, added_up, blocks, frequent_entries
from inclusio.llm.texts import WordHash, keyed_texts, mixed, text_slices, words_of
from inclusio.session import run_dir, shared_dir

#: Words in the longest context.
DEPTH = 2

#: Occurrences from which a string is part of the tree.
MIN_COUNT = 5

#: A context is stored from this log-likelihood gain over its suffix, in nats,
#: and one more for each next word it lists.
MIN_GAIN = 5.0

#: Weight of the shorter context's distribution, in observations.
SMOOTHING = 1.0

#: Every task holds the words, and strings of the tree, that are at least one in
#: HEAD tokens: at most HEAD of each length.  No key of the later join is larger.
HEAD = 1 << 21

#: Size of a table of bits, whatever the number of its keys.
BITS = 1 << 27

#: Strings that are counted together, and bytes that are worked on at once.
BLOCK_STRINGS = 1 << 21
SLICE = 1 << 20

#: Stands for the end of a text, and for what comes before one.
END = np.uint64(0)


def token_stream(data: np.ndarray, offsets: np.ndarray, hasher: WordHash) -> tuple[np.ndarray, np.ndarray]:
    """An end, then each document's word hashes and its end; and where each
    document's tokens begin."""
    words = words_of(data, offsets)
    docs = len(offsets) - 1
    first = words.first + np.arange(docs + 1) + 1
    tokens = np.full(first[-1], END)
    is_word = np.ones(len(tokens), bool)
    is_word[0] = is_word[first[1:] - 1] = False
    tokens[is_word] = hasher.of(hasher.sums(words.data), words.start, words.end)
    return tokens, first


def word_strings(tokens: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1 to DEPTH + 1 words: a hash of the string that ends at each token
    after the first, and whether it lies within one document."""
    out, whole = [(tokens[1:], np.ones(len(tokens) - 1, bool))], None
    ends = np.cumsum(tokens == END)
    code = tokens
    for n in range(2, DEPTH + 2):
        last = np.concatenate([tokens[:1], code[:-1]])
        code = mixed(last * np.uint64(0x9E3779B97F4A7C15) + tokens + np.uint64(n))
        at = np.arange(1, len(tokens))
        whole = (at >= n - 1) & (ends[at - 1] == ends[np.maximum(at - n + 1, 0)])
        out.append((code[1:], whole))
    return out


def groups_of_texts(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token after the first, which of 256 groups its text falls in."""
    group = mixed(np.add.reduceat(tokens, first[:-1])) & np.uint64(255)
    return np.repeat(group.astype(np.uint8), np.diff(first))


def contexts(tokens: np.ndarray, strings: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """Hashes of the first n - 1 words of the strings of n words."""
    return np.concatenate([tokens[:1], strings[n - 2][0][:-1]])


def _counted(n: int, report, shorter: Bits | None = None):
    """Count the strings of ``n`` words of each block of text, if ``shorter`` is
    given only those whose parts it has; ``report(keys, groups of their texts)``
    makes the rows."""

    def run(batches):
        hasher, held, size = WordHash(), [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text"), SLICE):
                tokens, first = token_stream(data, offsets, hasher)
                strings, group = word_strings(tokens), groups_of_texts(tokens, first)
                code, kept = strings[n - 1]
                if shorter:
                    kept = kept & shorter.has(contexts(tokens, strings, n)) & shorter.has(strings[n - 2][0])
                held.append((code[kept], group[kept]))
                size += kept.sum()
                if size > BLOCK_STRINGS:
                    yield from report(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if size:
            yield from report(*map(np.concatenate, zip(*held)))

    return run


def _word_rows(words: np.ndarray, _):
    keys, n = np.unique(words, return_counts=True)
    for i in range(0, len(keys), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(keys[i : i + 100_000].view(np.int64)), pa.array(n[i : i + 100_000])], ["key", "n"])


def frequent_strings(training: DataFrame, min_count: int, words: Bits | None = None) -> DataFrame:
    """``size``, ``fingerprint`` and count ``n`` of all strings of two words and
    more that occur ``min_count`` times or more, and as ``place`` the first group
    of texts that holds them.  ``words`` has all words that are as frequent.

    Shorter strings come first: a string is counted only if its parts are frequent."""
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1

    def rows(n):
        def run(keys, places):
            f, c, times, place = added_up(keys, np.zeros(len(keys), np.uint8), None, places)
            return blocks(n, (f, c, times, place), groups)

        return run

    found, shorter = [], words
    for n in range(2, DEPTH + 2):
        counted = training.mapInArrow(_counted(n, rows(n), shorter), BLOCKS)
        found.append(_saved(frequent_entries(counted, min_count).select("size", "fingerprint", "n", "place"), "frequent-strings"))
        shorter = Bits(found[-1].select(F.col("fingerprint").alias("key")))
    return reduce(DataFrame.unionAll, found)


class Bits:
    """A set of 64-bit keys that takes few others for its own: one bit per key,
    in a table whose size does not depend on their number."""

    def __init__(self, keys: DataFrame):
        key = F.col("key").bitwiseAND(BITS - 1)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int"))
        found = keys.groupBy(F.shiftright(key, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(BITS // 64, np.uint64)
        self.bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        key = keys & np.uint64(BITS - 1)
        return (self.bits[(key >> np.uint64(6)).astype(np.int64)] >> (key & np.uint64(63)) & np.uint64(1)).astype(bool)


class Lookup:
    """Values by 64-bit key; a table of bits turns most other keys away."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known keys, and their values."""
        if not hasattr(self, "seen"):
            self.seen = np.zeros(1 << 23, bool)
            self.seen[(self.keys & np.uint64((1 << 23) - 1)).astype(np.int64)] = True
        at = np.flatnonzero(self.seen[(keys & np.uint64((1 << 23) - 1)).astype(np.int64)])
        if not len(at):
            return at, self.values[:0]
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        same = self.keys[place] == keys[at]
        return at[same], self.values[place[same]]


def _described(frequent: Bits):
    """Hashes of frequent strings, of their context and of their own suffix, from
    the group of texts that is noted for them."""

    def run(batches):
        hasher = WordHash()
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text"), SLICE):
                tokens, first = token_stream(data, offsets, hasher)
                strings, group = word_strings(tokens), groups_of_texts(tokens, first)
                for n in range(2, DEPTH + 2):
                    code, whole = strings[n - 1]
                    at = np.flatnonzero(whole & frequent.has(code ^ group))
                    found, one = np.unique(code[at], return_index=True)
                    keys = (found, contexts(tokens, strings, n)[at[one]], strings[n - 2][0][at[one]])
                    yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)) for k in keys], ["key", "context", "suffix"])

    return run


def _scored(head: Lookup, tree: Bits, top: Lookup):
    """Per document: the part of frequent words and strings in its scores, and the
    hashes of all other words and of strings that the tree may hold."""

    def run(batches):
        hasher, row = WordHash(), TaskContext.get().partitionId() << 40
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column("text"), SLICE):
                tokens, first = token_stream(data, offsets, hasher)
                at, counts = head.find(tokens[1:])
                common, value, added = np.zeros(len(tokens) - 1, bool), np.zeros(len(tokens) - 1), np.zeros(len(tokens) - 1)
                common[at], value[at] = True, np.log10(counts + 0.1)
                places, rare = [], []
                for n, (code, whole) in enumerate(word_strings(tokens), 1):
                    # Rare words are asked for in any case, with their count.
                    at = np.flatnonzero(whole & tree.has(code) if n > 1 else whole)
                    held, weight = top.find(code[at])
                    added[at[held]] += weight
                    at = np.delete(at, held) if n > 1 else np.flatnonzero(~common)
                    places.append(at)
                    rare.append(code[at])
                first = first - 1
                sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[first]) for x in (common, value, added)]
                places, rare = np.concatenate(places), np.concatenate(rare)
                order = np.argsort(places, kind="stable")
                ends = np.searchsorted(places[order], first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + j - i)),
                        batch.column("doc_id").slice(i, j - i),
                        pa.array(np.diff(first)),
                        *map(pa.array, sums),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(rare[order].view(np.int64))),
                    ],
                    ["row", "doc_id", "n_tokens", "n_common", "common", "added", "rare"],
                )
                row += j - i

    return run


def _saved(table: DataFrame, label: str) -> DataFrame:
    path = run_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def learn_tree(training: DataFrame, counts: DataFrame, total: int, distinct: int) -> DataFrame:
    """The suffix tree of the training texts, with the counts of their words.

    One row for each string that is a stored context or ends in a word that its
    context lists: ``key``, how often it occurs (``n``) and ``weight``, which it
    adds to the log10 probability of a text wherever it occurs.  (Every string but
    those at the end of a text is also the context of a word, and the end of a text
    stands before the next.)  A word that its context does not list keeps its
    chance after the shorter context, scaled to what is left."""
    words = counts.where(F.col("n") >= MIN_COUNT)
    frequent = frequent_strings(training, MIN_COUNT, Bits(words))
    bits = Bits(frequent.select(F.col("fingerprint").bitwiseXOR(F.col("place")).alias("key")))
    described = training.mapInArrow(_described(bits), "key long, context long, suffix long")
    described = described.groupBy("key").agg(F.min("context").alias("context"), F.min("suffix").alias("suffix"))
    strings = _saved(frequent.withColumnRenamed("fingerprint", "key").join(described, "key").drop("place"), "word-strings")

    # Every part of a frequent string is at least as frequent.
    shorter = words.select("key", "n", ((F.col("n") + 0.1) / (total + 0.1 * (distinct + 1))).alias("chance"))
    tree = []
    for size in range(2, DEPTH + 2):
        rows = (
            strings.where(F.col("size") == size)
            .join(shorter.select(F.col("key").alias("suffix"), F.col("chance").alias("plain")), "suffix")
            .join(shorter.select(F.col("key").alias("context"), F.col("n").alias("times")), "context")
            .select("key", "context", "n", "times", "plain", ((F.col("n") + SMOOTHING * F.col("plain")) / (F.col("times") + SMOOTHING)).alias("chance"))
        )
        rows = _saved(rows, "next-words")
        left = F.greatest(1 - F.sum("chance"), F.lit(1e-6)) / F.greatest(1 - F.sum("plain"), F.lit(1e-6))
        gain = F.sum(F.col("n") * F.log(F.col("chance") / F.col("plain"))) + (F.col("times") - F.sum("n")) * F.log(left)
        stored = rows.groupBy("context", "times").agg(F.log10(left).alias("left"), gain.alias("gain"), F.count("*").alias("listed"))
        stored = _saved(stored.where(F.col("gain") >= MIN_GAIN + F.col("listed")).select("context", "times", "left"), "contexts")
        listed = rows.join(stored.select("context", "left"), "context", "left")
        tree += [
            stored.select(F.col("context").alias("key"), F.col("times").alias("n"), F.col("left").alias("weight")),
            listed.where("left is not null").select("key", "n", (F.log10(F.col("chance") / F.col("plain")) - F.col("left")).alias("weight")),
        ]
        shorter = listed.select("key", "n", F.when(F.col("left").isNull(), F.col("plain")).otherwise(F.col("chance")).alias("chance"))
    return _saved(reduce(DataFrame.unionAll, tree).groupBy("key", "n").agg(F.sum("weight").alias("weight")), "suffix-tree")


def _head(table: DataFrame, value: str, total: int) -> Lookup:
    top = table.where(F.col("n") * HEAD >= total).select("key", value).toPandas()
    return Lookup(top["key"].to_numpy(np.int64).view(np.uint64), top[value].to_numpy())


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` of every whole text.

    The model learns from rows whose ``held_out`` (an expression over
    ``doc_id``) is false.  Tokens are lower-cased words and one end; a null text
    has only the end.  Both scores are log10 probabilities: ``base_score`` takes
    words as independent, with 0.1 added to each count; ``score`` is the
    tree's.  Repeated rows each keep a line; without training rows both scores
    rest on the added 0.1 alone.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = keyed_texts(docs)
    training = texts.where(~held_out).select("text")
    words = training.mapInArrow(_counted(1, _word_rows), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct = map(int, words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first())
    tree = learn_tree(training, words, total, distinct)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = _scored(_head(words, "n", total), Bits(tree), _head(tree, "weight", total))
    saved = _saved(texts.mapInArrow(scored, f"row long, doc_id {id_type}, n_tokens long, n_common long, common double, added double, rare array<long>"), "scores")
    values = words.select("key", "n", F.log10(F.col("n") + 0.1).alias("word"), F.lit(0.0).alias("weight"))
    values = values.unionAll(tree.select("key", F.lit(None).cast("long"), F.lit(0.0), "weight"))
    rare = saved.select("row", F.explode("rare").alias("key")).join(values, "key")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum("word").alias("rare_words"), F.sum("weight").alias("rare_strings"))
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    unseen = (F.col("n_tokens") - known) * log10(0.1)
    base = F.col("common") + F.coalesce("rare_words", F.lit(0.0)) + unseen - F.col("n_tokens") * log10(total + 0.1 * (distinct + 1))
    return saved.join(rare, "row", "left").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("added") + F.coalesce("rare_strings", F.lit(0.0))).alias("score"),
    )
