"""Quality scores by co-training two views of a document.

One classifier reads the text, by runs of three bytes.  The other reads page
metadata: language, source, length and layout.  In each round either one labels
the unlabelled documents it is surest of, and the other learns from them too.
Both views are then calibrated on labelled documents kept aside, and combined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inclusio.llm.linear import Rows, fit, hashed_sample, sigmoid
from inclusio.llm.texts import IS_SPACE, text_slices

CONTENT_FEATURES = 1 << 16
PAGE_FEATURES = 1 << 12

#: Bounds on the fitted sample.
MAX_LABELLED, MAX_POOL = 6_000, 6_000

ROUNDS = 4

#: Share of the pool that a view may label in a round, and how sure it must be.
SHARE_A_ROUND, SURE = 0.1, 0.95

#: Documents below this chance of good quality are rejected.
THRESHOLD = 0.3


class Model(NamedTuple):
    content: np.ndarray
    page: np.ndarray
    combined: np.ndarray


def content_features(column: pa.Array) -> list[np.ndarray]:
    """Numbers of the distinct three-byte runs of each whole text."""
    out = []
    for i, j, data, offsets in text_slices(column):
        wide = data.astype(np.uint32)
        codes = np.zeros(len(data), np.int64)
        if len(data) > 2:
            codes[2:] = ((wide[2:] | wide[1:-1] << 8 | wide[:-2] << 16) * np.uint32(2654435761)) >> np.uint32(16)
        doc = np.repeat(np.arange(j - i), np.diff(offsets))
        inside = np.arange(len(data)) - offsets[doc] >= 2
        found = np.unique(doc[inside] << 32 | codes[inside])
        first = np.searchsorted(found, np.arange(j - i + 1) << 32)
        numbers = (found & 0xFFFFFFFF).astype(np.int32)
        out += [numbers[a:b] for a, b in zip(first, first[1:])]
    return out


def page_features(column: pa.Array, lang: pa.Array, source: pa.Array) -> list[np.ndarray]:
    """Numbers for language, source and, in steps, length and layout."""
    kinds = np.zeros((256, 5), np.int32)
    kinds[65:91, 0] = 1
    kinds[48:58, 1] = 1
    kinds[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], 2] = 1
    kinds[10, 3] = 1
    kinds[IS_SPACE, 4] = 1
    rows = []
    for i, j, data, offsets in text_slices(column):
        for a, b in zip(offsets, offsets[1:]):
            counts = np.bincount(data[a:b], minlength=256) @ kinds
            words = bytes(data[a:b]).lower().split()
            shares = counts[:3] / max(b - a, 1)
            steps = [np.log2(b - a + 1), *np.ceil(20 * shares), np.log2(1 + counts[3]), np.log2(1 + (b - a) / (counts[3] + 1)), 10 * len(set(words)) / max(len(words), 1), (b - a) / (counts[4] + 1)]
            rows.append([min(int(s), 31) for s in steps])
    # crc32 of short texts keeps the numbers the same in every process.
    from zlib import crc32

    names = [[crc32(f"{k}:{x}".encode()) % (PAGE_FEATURES - 512) + 512 for x in values.to_pylist()] for k, values in (("lang", lang), ("source", source))]
    return [np.unique(np.array([*(k * 32 + s for k, s in enumerate(steps)), a, b], np.int32)) for steps, a, b in zip(rows, *names)]


def _metadata(docs: DataFrame) -> tuple[Column, Column]:
    """Language and source, empty where a table lacks them."""
    return tuple(F.coalesce(F.col(c).cast("string"), F.lit("")) if c in docs.columns else F.lit("") for c in ("lang", "source"))


def _views(text: Column, lang: Column, source: Column) -> Column:
    def run(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        views = ([f.tobytes() for f in v] for v in (content_features(text), page_features(text, lang, source)))
        return pa.StructArray.from_arrays([pa.array(v, pa.binary()) for v in views], ["content", "page"])

    return F.arrow_udf(run, "struct<content: binary, page: binary>")(text, lang, source)


def _logistic(rows: Rows, n_features: int, good: np.ndarray) -> np.ndarray:
    """Classifier of the rows with a label: 1 good, 0 not; -1 has none."""
    use = good >= 0
    slope = lambda margin: np.where(use, sigmoid(margin) - good, 0) / max(use.sum(), 1)
    return fit(rows, n_features, slope)


def co_train(views: tuple[Rows, Rows], good: np.ndarray, aside: np.ndarray) -> Model:
    """Fit both views.  ``good`` is 1, 0 or -1 (no label); rows marked ``aside``
    are for calibration alone."""
    sizes, pool = (CONTENT_FEATURES, PAGE_FEATURES), good < 0
    taught = [np.where(aside, -1, good) for _ in views]
    for turn in range(ROUNDS + 1):
        weights = [_logistic(rows, n, labels) for rows, n, labels in zip(views, sizes, taught)]
        if turn == ROUNDS:
            break
        for k, rows in enumerate(views):
            chance = sigmoid(rows.margins(weights[k]))
            sure = np.maximum(chance, 1 - chance)
            open_ = np.flatnonzero(pool & (taught[1 - k] < 0) & (sure >= SURE))
            best = open_[np.argsort(-sure[open_], kind="stable")][: max(1, int(SHARE_A_ROUND * pool.sum()))]
            taught[1 - k][best] = chance[best] > 0.5
    margins = np.stack([rows.margins(w) for rows, w in zip(views, weights)], axis=1)[aside] / 4
    combined, label = np.array([1.0, 1.0, 0.0]), good[aside]
    for _ in range(300 if len(label) else 0):
        miss = sigmoid(margins @ combined[:2] + combined[2]) - label
        combined -= 0.5 * np.append(miss @ margins / len(label) + 0.01 * (combined[:2] - 1), miss.mean())
    return Model(*weights, combined)


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """The two views, from at most MAX_LABELLED documents with a ``quality`` in
    ``labels`` and MAX_POOL without; None if no document has one."""
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    known = hashed_sample(labels, MAX_LABELLED)
    drawn = hashed_sample(docs.select("doc_id").where("doc_id is not null").join(labels, "doc_id", "left_anti"), MAX_POOL).select("doc_id", F.lit(-1).alias("good"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = docs.select("doc_id", text.alias("text"), *(c.alias(n) for c, n in zip(_metadata(docs), ("lang", "source"))))
    chosen = parts.join(F.broadcast(known.unionAll(drawn)), "doc_id")
    sample = chosen.select("doc_id", "good", _views(F.col("text"), F.col("lang"), F.col("source")).alias("views"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("fifth")).toArrow().sort_by("doc_id")
    good = sample["good"].to_numpy().astype(np.int64)
    if not (good >= 0).any():
        return None
    views = sample["views"].combine_chunks()
    rows = tuple(Rows([np.frombuffer(f, np.int32) for f in views.field(k).to_pylist()]) for k in ("content", "page"))
    return co_train(rows, good, sample["fifth"].to_numpy(zero_copy_only=False).astype(bool) & (good >= 0))


def score(docs: DataFrame, model: Model | None) -> Column:
    """Chance of good quality of every whole text in ``docs``, from both views.
    A null text is read as empty; without a model every score is 1."""
    if model is None:
        return F.lit(1.0)

    def run(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        margins = [np.array([w[f].sum() + w[-1] for f in v]) / 4 for v, w in ((content_features(text), model.content), (page_features(text, lang, source), model.page))]
        return pa.array(sigmoid(margins[0] * model.combined[0] + margins[1] * model.combined[1] + model.combined[2]), pa.float64())

    return F.arrow_udf(run, "double")(F.coalesce(F.col("text").cast("string"), F.lit("")), *_metadata(docs))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that reach THRESHOLD."""
    return docs.where(score(docs, learn(docs, labels)) >= THRESHOLD)
