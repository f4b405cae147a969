"""Whitened vectors equal a dense eigendecomposition; odd vectors have defined results."""

import numpy as np
import pytest

from paddock.llm import whitening
from paddock.llm.whitening import whitened_vectors


def dense(vectors):
    """Whole-step vectors, variances, components and exact deviations by plain numpy."""
    x = np.floor(256 * np.array(vectors, dtype=float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    off = fit - sums / n
    values, axes = np.linalg.eigh(off.T @ off / n)
    return x - sums / n, values[::-1], axes[:, ::-1], ((n * x - sums) ** 2).sum(axis=1), n


def check(df, vectors, count=4):
    rows = sorted(df.collect(), key=lambda r: (r.vec_id, r.component))
    off, values, axes, deviations, n = dense(vectors)
    count = min(count, int((values > values[0] * 1e-12).sum()))
    got = np.array([r.whitened for r in rows]).reshape(-1, count)
    want = off @ axes[:, :count] / np.sqrt(values[:count])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [r.deviation for r in rows[::count]] == deviations.tolist() and {r.n for r in rows} == {n}
    assert np.allclose([r.explained for r in rows[:count]], values[:count] / values.sum(), rtol=1e-9)
    assert max(r.identity_error for r in rows) < 1e-9


@pytest.mark.parametrize("width,full", [(3, 256), (12, 256), (40, 8)])
def test_equals_dense_decomposition(spark, monkeypatch, width, full):
    monkeypatch.setattr(whitening, "FULL_WIDTH", full)
    random = np.random.default_rng(width)
    vectors = (random.normal(size=(300, width)) * np.linspace(3, 0.2, width) + 5).round(3)
    vectors[40:90] = vectors[7]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string")
    check(whitened_vectors(df), vectors)


def test_equal_variances_and_flat_directions(spark):
    # The corners of a cross: two directions of equal weight, one weaker, one without any.
    corners = [(4, 0, 0, 1), (-4, 0, 0, 1), (0, 4, 0, 1), (0, -4, 0, 1), (0, 0, 2, 1), (0, 0, -2, 1)]
    df = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(corners)], "vec_id long, embedding array<double>")
    rows = whitened_vectors(df).collect()
    assert {r.component for r in rows} == {1, 2, 3} and max(r.identity_error for r in rows) < 1e-12
    assert np.allclose(sorted(r.explained for r in rows), [4 / 36] * 6 + [16 / 36] * 12)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, -1.0]), (3, None), (4, []), (5, [nan, 1.0]), (6, [1.0, inf]), (7, [None, 1.0]),
            (8, [1.0, 2.0, 3.0]), (None, [0.5, 0.25])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = whitened_vectors(df).collect()
    assert sorted(r.vec_id or 0 for r in got) == [0, 0, 1, 1, 1, 1, 2, 2] and {r.n for r in got} == {3}
    assert whitened_vectors(df.limit(0)).count() == 0
    assert whitened_vectors(df.filter("vec_id = 1")).count() == 0
    huge = spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 1.0])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whitened_vectors(huge).collect()] == [None, None]
