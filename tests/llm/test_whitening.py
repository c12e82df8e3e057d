"""Whitening against numpy's eigenvectors and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from dealerpulse.llm import queries, whitening


def whole(vectors):
    return [[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for v in vectors]


def save(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, component string, n int").write.parquet(f"{folder}/embeddings.parquet")
    return queries.whitened_vectors(spark, str(folder))


def test_equals_eigenvectors_of_the_whole_covariance(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(3, 0.5, 20)).astype(np.float32).tolist()
    vectors += vectors[:40]  # repeated vectors count once
    odd = [None, [1.0] * 19 + [None], [1.0] * 19 + [float("nan")], [float("-inf")] + [1.0] * 19, [], [1.0]]
    found = save(spark, tmp_path, [(i, v, "x", "y", 0) for i, v in enumerate(vectors + odd)]).toPandas()
    assert len(found) == len(vectors) * 16 and set(found["vec_id"]) == set(range(len(vectors)))

    x = whole(vectors)
    distinct = sorted(set(map(tuple, x)))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    exact = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    assert found.groupby("vec_id")["deviation"].agg(["min", "max"]).to_numpy().tolist() == [[e, e] for e in exact]
    centred = np.array([[(n * a - s) / n for a, s in zip(row, sums)] for row in distinct])
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1][:16], components[:, ::-1][:, :16]
    white = found.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(-1, 16)
    expected = np.array([[(n * a - s) / n for a, s in zip(row, sums)] for row in x]) @ components / values**0.5
    signs = np.sign((white * expected).sum(axis=0))
    assert np.abs(white * signs - expected).max() < 1e-9
    assert (found["n"] == n).all() and found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-12
    explained = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values / (centred**2).sum() * n, rtol=1e-12)


def test_components_without_variance_are_left_out(spark, tmp_path):
    flat = save(spark, tmp_path / "flat", [(i, [float(i), 2.0 * i, 5.0], None, None, None) for i in range(9)]).toPandas()
    assert set(flat["component"]) == {1} and np.allclose(flat["explained"], 1)
    assert save(spark, tmp_path / "equal", [(i, [1.0, 2.0], None, None, None) for i in range(3)]).count() == 0
    assert save(spark, tmp_path / "none", [(1, None, None, None, None), (2, [], None, None, None)]).count() == 0
    assert save(spark, tmp_path / "empty", []).count() == 0


@pytest.mark.parametrize("dimensions", [1, 5, 17, 120])
def test_eigenvectors_reach_double_precision(dimensions):
    rng = np.random.default_rng(dimensions)
    rows = rng.standard_normal((400, dimensions))
    rows[:, dimensions // 2:] = rows[:, :dimensions - dimensions // 2]  # equal and zero eigenvalues
    matrix = rows.T @ rows / 400
    values, vectors = whitening.jacobi_davidson(lambda b: matrix @ b, dimensions, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_minimal_residuals_solve_indefinite_systems():
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    matrix, right = turn * np.linspace(-2, 3, 12) @ turn.T, rng.standard_normal((12, 3))
    assert np.allclose(matrix @ whitening.minres(lambda b: matrix @ b, right, 12), right, atol=1e-8)
