"""Linear classifiers over sparse 0/1 features, fitted with numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Rows:
    """Feature numbers of many rows, end to end."""

    def __init__(self, features: list[np.ndarray]):
        self.size = np.array([len(f) for f in features], np.int64)
        self.features = np.concatenate([np.zeros(0, np.int32), *features]).astype(np.int32)
        self.row = np.repeat(np.arange(len(features)), self.size)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Sum of each row's weights and the intercept, the last weight."""
        return np.bincount(self.row, weights[self.features], len(self.size)) + weights[-1]

    def slopes(self, by_row: np.ndarray, n: int) -> np.ndarray:
        """Gradient of all weights from that of each row's margin."""
        return np.append(np.bincount(self.features, by_row[self.row], n - 1), by_row.sum())


def fit(rows: Rows, n_features: int, slope: Callable[[np.ndarray], np.ndarray], steps: int = 60, rate: float = 0.05, sparse: float = 2e-4) -> np.ndarray:
    """Weights (the last is the intercept) by Adam.  ``slope`` gives the gradient
    of the mean loss by each row's margin.  After each step, weights shrink by
    ``sparse`` times the step, so that features without effect stay at 0."""
    weights = np.zeros(n_features + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        g = rows.slopes(slope(rows.margins(weights)), len(weights))
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        scale = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        weights -= scale * first / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - sparse * scale[:-1], 0)
    return weights


def hashed_sample(rows: DataFrame, n: int) -> DataFrame:
    """``n`` rows at most, drawn by a hash of ``doc_id``: the same ones each time."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(n)
