"""Toxicity scores by non-negative positive-unlabelled learning.

Documents confirmed as toxic are the positives; all others, toxic or not, are
unlabelled.  The risk of calling an unlabelled text clean is corrected by the
share of toxic ones among them, and never falls below 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inclusio.llm.linear import Rows, fit, hashed_sample, sigmoid
from inclusio.llm.texts import IS_LETTER, WordHash, keyed_texts, text_slices, words_of

FEATURES = 1 << 18

#: A word counts as a whole and by its first letters, which catches endings
#: that were never seen.
PREFIXES = (4, 5, 6)

#: Bounds on the fitted sample.
MAX_POSITIVE, MAX_UNLABELLED = 4_000, 8_000


def word_features(column: pa.Array) -> list[np.ndarray]:
    """Numbers of the distinct words and word beginnings of each whole text."""
    hasher, out = WordHash(), []
    for i, j, data, offsets in text_slices(column):
        words = words_of(data, offsets, IS_LETTER)
        sums, size = hasher.sums(words.data), words.end - words.start
        doc = np.repeat(np.arange(j - i), np.diff(words.first))
        keys = [doc << 32 | (hasher.of(sums, words.start, words.end) & np.uint64(FEATURES - 1)).astype(np.int64)]
        for n in PREFIXES:
            long = size > n
            codes = hasher.of(sums, words.start[long], words.start[long] + n) + np.uint64(n)
            keys.append(doc[long] << 32 | (codes & np.uint64(FEATURES - 1)).astype(np.int64))
        found = np.unique(np.concatenate(keys))
        first = np.searchsorted(found, np.arange(j - i + 1) << 32)
        numbers = (found & 0xFFFFFFFF).astype(np.int32)
        out += [numbers[a:b] for a, b in zip(first, first[1:])]
    return out


def _features(text: Column) -> Column:
    def run(column: pa.Array) -> pa.Array:
        return pa.array([f.tobytes() for f in word_features(column)], pa.binary())

    return F.arrow_udf(run, "binary")(text)


def _nonnegative_slope(toxic: np.ndarray, prior: float):
    """Gradient of the corrected risk with logistic loss.  Where the corrected
    risk of the unlabelled turns negative, that part is pushed back up."""
    n_toxic, n_other = max(toxic.sum(), 1), max((~toxic).sum(), 1)

    def slope(margin: np.ndarray) -> np.ndarray:
        p, as_clean = sigmoid(margin), np.logaddexp(0, margin)
        clean_risk = as_clean[~toxic].sum() / n_other - prior * as_clean[toxic].sum() / n_toxic
        sign = 1.0 if clean_risk >= 0 else -1.0
        return np.where(toxic, prior / n_toxic * ((p - 1) - sign * p), sign * p / n_other)

    return slope


def learn(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the classifier from ``labels`` (``doc_id``, ``toxic``).

    The sample holds MAX_POSITIVE toxic and MAX_UNLABELLED other documents at
    most; the class prior comes from all labels.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = float(labels.agg(F.avg("toxic")).first()[0] or 0)
    confirmed = hashed_sample(labels.where("toxic = 1"), MAX_POSITIVE).select("doc_id", F.lit(True).alias("confirmed"))
    drawn = hashed_sample(docs.select("doc_id").where("doc_id is not null"), MAX_UNLABELLED).select("doc_id", F.lit(False).alias("confirmed"))
    chosen = F.broadcast(confirmed.unionAll(drawn))
    sample = keyed_texts(docs).join(chosen, "doc_id").select("doc_id", "confirmed", _features(F.col("text")).alias("features")).toArrow().sort_by([("doc_id", "ascending"), ("confirmed", "ascending")])
    toxic = sample["confirmed"].to_numpy().astype(bool)
    if not toxic.any():
        return np.append(np.zeros(FEATURES), -10.0)
    rows = Rows([np.frombuffer(f, np.int32) for f in sample["features"].to_pylist()])
    return fit(rows, FEATURES, _nonnegative_slope(toxic, prior), steps=80, rate=0.1, sparse=3e-3)


def score(text: Column, weights: np.ndarray) -> Column:
    """Chance that each whole text is toxic; a null text is read as empty."""
    small = weights.astype(np.float32)

    def run(column: pa.Array) -> pa.Array:
        return pa.array(sigmoid(np.array([small[f].sum(dtype=np.float64) for f in word_features(column)]) + float(small[-1])), pa.float64())

    return F.arrow_udf(run, "double")(text)
