"""Whitened components against a plain eigendecomposition and exact whole-number sums."""

import numpy as np
import pytest

from shoptrail.llm.whitening import below, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, length string"


def vectors(count, size, seed, odd=()):
    """Made-up vectors that vary along some directions more than along others."""
    rng = np.random.default_rng(seed)
    spread = rng.standard_normal((size, size)) * np.linspace(0.02, 0.4, size)
    rows = (rng.standard_normal((count, size)) @ spread).astype(np.float32).tolist()
    return [(3 * i, v, "clash", "clash") for i, v in enumerate([*rows, *odd])]


@pytest.mark.parametrize("size", [1, 5, 24])
def test_whiten(spark, size):
    odd = [None, [], [float("nan")] * size, [float("-inf")] * size, [None] * size]
    rows = vectors(300, size, size, odd)
    rows += rows[:7]
    kept = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    x = np.floor(1024 * np.array([r[1] for r in kept], np.float64)).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True).reshape(size, size))
    values, axes = values[::-1][:8], axes.T[::-1][:8]
    want = (x - sums / n) @ axes.T / np.sqrt(values)
    got = whiten(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    order = np.argsort([r[0] for r in kept], kind="stable")
    assert [r.vec_id for r in got] == [kept[i][0] for i in order]
    found = np.array([r.whitened for r in got])
    signs = np.sign((found * want[order]).sum(axis=0))
    assert np.abs(found * signs - want[order]).max() < 1e-8
    assert [int(r.deviation) for r in got] == [sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums)) for i in order]
    assert np.allclose(got[0].explained, values / np.cov(x.T, bias=True).reshape(size, size).trace(), rtol=1e-9)
    assert {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-9


def test_vectors_that_hardly_vary(spark):
    """Equal vectors have no components, and vectors on a line have one."""
    same = whiten(spark.createDataFrame([(i, [0.5, 2.0], "", "") for i in range(3)], SCHEMA)).collect()
    assert [(r.whitened, int(r.deviation)) for r in same] == [([], 0)] * 3
    line = whiten(spark.createDataFrame([(i, [i / 4, i / 2, 1.0], "", "") for i in range(9)], SCHEMA)).collect()
    assert {len(r.whitened) for r in line} == {1}


def test_lengths_apart_and_huge_components(spark):
    short, long = vectors(50, 3, 1), vectors(60, 4, 2)
    huge = [(1000, [3e38, -3e38, 1.0], "", "")]
    alone = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(long, SCHEMA)).collect()}
    mixed = whiten(spark.createDataFrame(short + huge + [(i + 5000, *r) for i, *r in long], SCHEMA)).collect()
    assert len(mixed) == 111
    assert {r.vec_id - 5000: r.deviation for r in mixed if r.vec_id >= 5000} == alone


def test_empty_table(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_and_near_eigenvalues():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    values = np.array([9, 9, 9, 5, 5 - 1e-9, 4, *np.linspace(3, 0, 24)])
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_eigenpairs(matrix, 8)
    assert np.allclose(found, values[:8], rtol=1e-12)
    assert np.allclose(axes @ axes.T, np.eye(8), atol=1e-12)
    assert np.allclose(axes @ matrix, found[:, None] * axes, atol=1e-11)
    for shift in (-1.0, 0.5, 4.5, 8.0, 10.0):
        assert below(matrix, shift) == (values < shift).sum()
