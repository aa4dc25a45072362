"""Whitening against numpy's own decomposition."""

import numpy as np
import pytest

from mercator.llm import whitening
from mercator.llm.bidiagonal import right_singular_vectors

SCHEMA = "vec_id long, embedding array<float>, n string, whitened string"


def _table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", "y") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("name", ["plain", "ties", "low rank", "diagonal", "zero", "zero column", "one"])
def test_singular_vectors(name):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    matrix = {
        "plain": rng.normal(size=(12, 12)),
        "ties": turn @ np.diag([5.0] * 4 + [2.0] * 8) @ turn,
        "low rank": rng.normal(size=(12, 2)) @ rng.normal(size=(2, 12)),
        "diagonal": np.diag([3.0, 2.0, 0, 0, 1, 0]),
        "zero": np.zeros((4, 4)),
        "zero column": rng.normal(size=(9, 9)) * (np.arange(9) != 4),
        "one": np.array([[2.0]]),
    }[name]
    values, vectors = right_singular_vectors(matrix, 8)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale = max(expected[0], 1)
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-14 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values[: vectors.shape[1]], atol=1e-12 * scale)


def test_whitened_rows_equal_a_plain_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS", 2)  # so that the factors are reduced in several levels
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 10)) * np.arange(1, 11)
    vectors[7] = vectors[8]
    odd = [(900, None), (901, [1.0, None] * 5), (902, [float("nan")] * 10), (903, [float("inf")] * 10)]
    found = whitening.whitened_components(_table(spark, [*enumerate(vectors.tolist()), *odd]).repartition(9)).toPandas()
    grid = np.floor(1024 * vectors.astype(np.float32).astype(float))
    centred = grid - grid.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 500)
    values, directions = values[::-1], directions[:, ::-1]
    expected = centred @ directions[:, :8] / np.sqrt(values[:8])
    own = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert own.shape == (500, 8)
    assert np.allclose(own * np.sign((own * expected).sum(axis=0)), expected, atol=1e-9)
    assert found["identity_error"].max() < 1e-9 and (found["n"] == 500).all()
    share = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(share, values[:8] / values.sum())
    apart = 500 * grid.astype(np.int64) - grid.astype(np.int64).sum(axis=0)
    assert found.groupby("vec_id")["deviation"].first().tolist() == (apart**2).sum(axis=1).tolist()


def test_vectors_without_variance(spark):
    same = whitening.whitened_components(_table(spark, [(1, [1, 2]), (2, [1, 2])])).collect()
    assert len(same) == 4 and all(row.whitened is None and row.deviation == 0 for row in same)
    line = whitening.whitened_components(_table(spark, [(1, [1, 2]), (2, [3, 2]), (3, [1])])).collect()
    assert {row.component for row in line} == {1, 2} and len(line) == 6
    assert whitening.whitened_components(_table(spark, [(1, None)])).count() == 0
