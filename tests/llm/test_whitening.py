"""Whitening against NumPy on the same whole steps."""

from __future__ import annotations

import math

import numpy as np
import pytest

from framelearn.llm import whitening


@pytest.mark.parametrize("high", [1, 3, 700, 2 ** 40])
def test_cross_products_are_exact(high):
    rows = np.random.default_rng(1).integers(-high, high, (131, 5))
    sums, products = whitening.scatter(rows)
    exact = rows.astype(object)
    assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_equals_numpy(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))
    vectors = [*base.tolist(), *base[:20].tolist(), None, [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] * 6, []]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>, size int").repartition(3)
    rows = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    assert len(rows) == 4 * 80
    steps = np.floor(256 * np.array(vectors[:80])).astype(int)
    fit = np.unique(steps, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for c in range(1, 5):
        right = (steps - fit.mean(axis=0)) @ axes[:, -c] / math.sqrt(values[-c])
        own = np.array([rows[i, c].whitened for i in range(80)])
        assert np.allclose(own, right) or np.allclose(own, -right)
        assert rows[0, c].explained == pytest.approx(values[-c] / values.sum())
    assert rows[0, 1].n == len(fit) and rows[0, 1].identity_error < 1e-9
    assert int(rows[3, 1].deviation) == sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(steps[3], fit.sum(axis=0)))


def test_vectors_without_spread(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 2.0]), (3, [0.5]), (4, [0.5])], "vec_id int, embedding array<float>")
    rows = {(r.vec_id, r.component): r.whitened for r in whitening.whiten(table).collect()}
    assert {k: v is None for k, v in rows.items()} == {(1, 1): False, (1, 2): True, (2, 1): False, (2, 2): True, (3, 1): True, (4, 1): True}


def test_empty_table(spark):
    assert whitening.whiten(spark.createDataFrame([], "vec_id int, embedding array<float>")).collect() == []
