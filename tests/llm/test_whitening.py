"""Whitening against numpy's eigendecomposition, and its incremental parts by themselves."""

from __future__ import annotations

import math

import numpy as np
import pytest

from seawake.llm import whitening
from seawake.llm.whitening import Spectrum, run_whitened_embeddings, secular_roots, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, label int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors)], SCHEMA)


def test_secular_roots_lie_between_the_poles():
    rng = np.random.default_rng(5)
    for n in (1, 2, 9, 40):
        poles = np.cumsum(rng.uniform(1e-6, 3, n))
        weights = 10.0 ** rng.uniform(-9, 2, n)
        origin, x = secular_roots(poles, weights)
        expected = np.linalg.eigvalsh(np.diag(poles) + np.outer(np.sqrt(weights), np.sqrt(weights)))
        assert np.allclose(np.sort(poles[origin] + x), expected, rtol=1e-11)


@pytest.mark.parametrize("size", [1, 2, 7, 30])
def test_spectra_match_the_scatter(size):
    rng = np.random.default_rng(size)
    x = np.floor(rng.normal(0, 20, (90, size))) + 1e6
    if size > 2:  # equal and constant dimensions give repeated and zero eigenvalues
        x[:, 1], x[:, 2] = x[:, 0], 7
    first, second = Spectrum.empty(size), Spectrum.empty(size)
    for i, vector in enumerate(x):
        (first if i < 50 else second).add(vector)
    first.combine(second)
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    assert first.n == 90 and np.allclose(first.mean, x.mean(0))
    assert np.allclose(first.vectors * first.values @ first.vectors.T, scatter, atol=1e-9 * scatter.max())
    assert np.allclose(first.vectors.T @ first.vectors, np.eye(size), atol=1e-12)


def test_whitened_vectors(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(whitening, "VECTORS_PER_TASK", 12)
    rng = np.random.default_rng(2)
    good = (rng.normal(0, 1, (150, 5)) * [5, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [1.0, 2.0], []]
    rows = good + good[:40] + odd
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = run_whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(190) for c in range(1, 6)]
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9

    x = np.floor(np.array(good, np.float64) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    away = fit - sums / n
    values, vectors = np.linalg.eigh(away.T @ away / n)
    expected = (x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    whitened = np.array([r.whitened for r in found]).reshape(190, 5)
    signs = np.sign(whitened[0] * expected[0])
    assert np.allclose(whitened, np.r_[expected, expected[:40]] * signs, atol=1e-8)
    assert np.allclose([r.explained for r in found[:5]], values[::-1] / values.sum())
    assert [r.deviation for r in found[::5]] == [int(((n * v - sums) ** 2).sum()) for v in [*x, *x[:40]]]
    assert {r.n for r in found} == {n}


def test_tables_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0 and whiten(table(spark, [None, [math.nan]])).count() == 0
    found = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(found) == 6 and {(r.n, r.deviation, r.whitened, r.explained) for r in found} == {(1, 0, None, 0.0)}
