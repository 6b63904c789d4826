"""Whitening against a dense eigendecomposition, on vectors made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from streamtally.llm.whitening import fit_whitening, leading_components, quantised, whiten


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, x int")


def test_equals_dense_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    made = rng.standard_normal((600, 40)) * np.linspace(3, 1, 40) @ np.linalg.qr(rng.standard_normal((40, 40)))[0]
    odd = [None, [], [float("nan")] * 40, [None] * 40, [float("inf")] + [0.0] * 39, [1.0, 2.0]]
    rows = quantised(_table(spark, made.tolist() + odd + made[:50].tolist()))
    fitted = fit_whitening(rows, 6)
    x = np.floor(64 * made).astype(np.int64) + 1_000_000
    sums, n = x.sum(0), len(x)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:6], vectors[:, ::-1][:, :6]
    assert (fitted.n, fitted.sums.tolist()) == (n, sums.tolist())
    assert np.allclose(fitted.variances, values, rtol=1e-10) and np.isclose(fitted.total, centred.var(0).sum())
    assert fitted.identity_error < 1e-9
    signs = np.sign((fitted.components * vectors).sum(0))
    want = centred @ (vectors * signs) / np.sqrt(values)
    got = {r.id: r for r in whiten(rows, fitted).collect()}
    assert sorted(got) == [*range(600), *range(606, 656)]
    for i in range(600):
        assert np.allclose(got[i].whitened, want[i], atol=1e-8)
        assert got[i].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
    assert got[606].whitened == got[0].whitened


def test_flat_and_steep_spectra():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    for values in (np.linspace(60, 66, 300), 100.0 ** -np.arange(300.0).clip(0, 8), np.r_[np.ones(3), np.zeros(297)]):
        matrix = turn * values @ turn.T
        passes = []
        found, vectors, _ = leading_components(lambda block: passes.append(1) or matrix @ block, 300, 4)
        assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-10)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9)
        assert len(passes) < 250


def test_few_or_equal_vectors(spark):
    empty = quantised(_table(spark, [[1.0]]).limit(0))
    assert fit_whitening(empty) is None and whiten(empty, None).count() == 0
    same = quantised(_table(spark, [[1.0, 2.0]] * 3))
    assert whiten(same, fit_whitening(same)).count() == 0
    line = quantised(_table(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]]))
    rows = whiten(line, fit_whitening(line)).orderBy("id").collect()
    assert [len(r.whitened) for r in rows] == [1, 1, 1]
    assert np.isclose(np.var([r.whitened[0] for r in rows]), 1)
