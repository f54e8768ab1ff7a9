"""Whitening on small made-up vectors, some with close eigenvalues."""

import numpy as np
import pytest

from shopfloor.llm.whitening import fit_whitening, precise_eigenvectors, valid_vectors, whitened

SPECTRA = {
    "apart": np.linspace(1, 3, 40),
    "clusters": np.r_[1 + 1e-9 * np.arange(5), np.full(3, 2.0), np.linspace(3, 1e4, 32)],
    "equal": np.ones(6),
    "nothing": np.zeros(4),
    "almost singular": np.r_[np.zeros(5), 1 + 1e-12 * np.arange(5)],
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_are_right_to_double_precision(name):
    values = SPECTRA[name]
    turned = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = precise_eigenvectors(matrix)
    top = max(values.max(), 1)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * top * len(values))
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * top
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_close_eigenvalues_keep_their_own_vectors():
    # The two vectors are only told apart by a difference far below single precision.
    turned = np.linalg.qr(np.random.default_rng(2).normal(size=(3, 3)))[0]
    matrix = (turned * np.array([1.0, 1.0 - 1e-10, 0.5])) @ turned.T
    _, vectors = precise_eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(np.abs(vectors.T @ turned), np.eye(3), atol=1e-5)


@pytest.mark.parametrize("kind", ["long", "double"])
def test_whitened_vectors_are_uncorrelated(spark, kind):
    values = np.random.default_rng(3).normal(size=(300, 6)) @ np.random.default_rng(4).normal(size=(6, 6)) * 50 + 1_000_000
    values = np.floor(values)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(i, values[0].tolist()) for i in range(1000, 1400)]  # copies count once in the fit
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>").selectExpr("vec_id", f"cast(vector as array<{kind}>) as vector")
    fit = fit_whitening(vectors, 4)
    assert fit.n == 300 and fit.identity_error < 1e-12 and np.allclose(fit.sums, values.sum(axis=0))
    white = {r["vec_id"]: r["whitened"] for r in whitened(vectors, fit).collect()}
    assert len(white) == len(rows) and white[0] == white[1200]
    assert np.allclose(np.cov(np.array([white[i] for i in range(300)]).T, bias=True), np.eye(4), atol=1e-9)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, []), (7, [1.0]), (None, [1.0, 2.0])]
    vectors = valid_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"))
    assert [r["vec_id"] for r in vectors.collect()] == [1, None]
    # Equal vectors vary in nothing, so they have no components.
    assert [r["whitened"] for r in whitened(vectors, fit_whitening(vectors)).collect()] == [[], []]
    assert fit_whitening(vectors.limit(0)) is None
