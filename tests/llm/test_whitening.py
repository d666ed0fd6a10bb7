"""Whitening, against numpy's eigenvectors; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whitened


def test_factor_and_rotation():
    random = np.random.default_rng(2)
    for size, rank in ((1, 1), (2, 2), (7, 7), (16, 5), (33, 33)):
        points = random.normal(size=(rank, size)) * np.logspace(0, -3, size)
        matrix = points.T @ points
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-12 * matrix.max())
        columns = orthogonal_columns(factor)
        lengths = (columns**2).sum(0)
        assert np.allclose(lengths, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-13 * matrix.max())
        units = columns / np.sqrt(lengths)
        assert np.abs(units.T @ units - np.eye(rank)).max() < 1e-12


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_whitened_vectors(spark, kind):
    random = np.random.default_rng(3)
    points = np.floor(random.normal(size=(400, 12)) @ random.normal(size=(12, 12)) * 50) + 10**6
    convert = int if kind == "bigint" else float
    vectors = [[convert(x) for x in p] for p in points] + [[convert(x) for x in points[0]]] * 300
    odd = [None, [], [None] + vectors[0][1:], vectors[0][:5]] + ([[float("nan")] + vectors[0][1:]] if kind == "double" else [])
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], f"vec_id bigint, embedding array<{kind}>, n string").repartition(7)
    model = fit_whitening(rows, components=5)
    assert model.n == 400
    assert (model.sums == points.sum(0)).all()
    centred = points - points.mean(0)
    covariance = centred.T @ centred / 400
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    assert np.allclose(model.variances, values, rtol=1e-10)
    assert np.allclose(model.explained, values / np.trace(covariance), rtol=1e-10)
    assert np.allclose(np.abs((model.components * directions).sum(0)), 1, atol=1e-10)
    assert model.identity_error < 1e-9
    found = {r.vec_id: r.whitened for r in whitened(rows, model).collect()}
    assert sorted(found) == list(range(700))
    own = np.array([found[i] for i in range(400)])
    assert np.allclose(own, centred @ model.projection, atol=1e-9)
    assert np.abs(own.T @ own / 400 - np.eye(5)).max() < 1e-9
    assert found[500] == found[0]


def test_vectors_that_do_not_vary(spark):
    schema = "vec_id bigint, embedding array<double>"
    empty = spark.createDataFrame([], schema)
    assert whitened(empty, fit_whitening(empty)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = fit_whitening(same)
    assert (model.n, model.components.shape) == (1, (2, 0))
    assert [r.whitened for r in whitened(same, model).collect()] == [[], []]
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], schema)
    assert fit_whitening(line).components.shape == (3, 1)
