"""Whitened vectors against numpy on all rows at once."""

from __future__ import annotations

import numpy as np
import pytest

from inclusio.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, index long, x string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: copies, and some with missing or endless entries."""
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(6, 6))
    rows = [(i, (rng.normal(size=6) @ mixed).tolist(), 7, "x") for i in range(3000)]
    rows += [(4000 + i, rows[5][1], None, None) for i in range(500)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    return rows + [(5000 + i, v, 1, "y") for i, v in enumerate(odd)] + [(None, rows[0][1], 0, "")]


def test_equals_numpy(spark, vectors):
    got = whiten(spark.createDataFrame(vectors, SCHEMA).repartition(5), components=4).collect()
    kept = [(i, np.floor(np.float64(np.float32(v)) * 64).astype(int) + 1_000_000) for i, v, *_ in vectors if v and all(c is not None and np.isfinite(c) for c in v)]
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in kept)
    fit = np.array(sorted({tuple(x) for _, x in kept}))
    n, mean = len(fit), fit.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    want = {i: (x - mean) @ directions[:, order] / np.sqrt(values[order]) for i, x in kept}
    signs = np.sign(want[1]) * np.sign(next(r.whitened for r in got if r.vec_id == 1))
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(axis=0))) for i, x in kept}
    for r in got:
        np.testing.assert_allclose(r.whitened, want[r.vec_id] * signs, atol=1e-9)
        np.testing.assert_allclose(r.explained, values[order] / values.sum(), rtol=1e-9)
        assert r.n == n and r.deviation == exact[r.vec_id] and r.identity_error < 1e-9


def test_few_dimensions_and_rows(spark):
    def run(rows):
        return whiten(spark.createDataFrame(rows, SCHEMA)).collect()

    assert run([]) == run([(1, None, 1, "")]) == []
    assert [r.whitened for r in run([(1, [0.5, 0.5], 1, "")] * 2)] == [[], []]
    line = run([(i, [i / 4, i / 2, 1.0], 1, "") for i in range(4)])
    assert {len(r.whitened) for r in line} == {1} and line[0].explained == pytest.approx([1.0])
    with pytest.raises(ValueError, match="length"):
        run([(1, [0.5], 1, ""), (2, [0.5, 1.0], 1, "")])
