"""Whitening against a direct eigenvalue decomposition of small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n long"


def _solution(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    centred = (fitted * n - sums) / n
    values, block = np.linalg.eigh(centred.T @ centred / n)
    values, block = values[::-1][:count], block[:, ::-1][:, :count]
    return (x - sums / n) @ (block / np.sqrt(values)), values / np.trace(centred.T @ centred / n), ((x * n - sums) ** 2).sum(1)


@pytest.mark.parametrize("width", [5, 60])
def test_components_equal_a_direct_solution(spark, width):
    random = np.random.default_rng(width)
    vectors = (random.standard_normal((400, width)) * np.linspace(3, 1, width)).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, None, None), (901, [None] * width, None, None), (902, [float("nan")] * width, None, None),
           (903, [float("inf")] * width, None, None), (904, [], None, None), (905, [1.0], None, None)]
    grid = whitening.on_grid(spark.createDataFrame(rows + odd, SCHEMA))
    got = whitening.whiten(grid, whitening.fit(grid)).toPandas().sort_values(["vec_id", "component"])
    count = min(width, whitening.COMPONENTS)
    assert got["vec_id"].tolist() == np.repeat(np.arange(len(vectors)), count).tolist()
    expected, explained, deviation = _solution(vectors, count)
    found = got["whitened"].to_numpy().reshape(-1, count)
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose(got["explained"].to_numpy().reshape(-1, count), explained, rtol=1e-9)
    assert (got["deviation"].to_numpy().reshape(-1, count)[:, 0] == deviation).all()
    assert (got["n"] == 360).all() and (got["identity_error"] < 1e-9).all()


def test_no_variance_gives_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0], None, None)] * 3, [(1, None, None, None)]):
        grid = whitening.on_grid(spark.createDataFrame(rows, SCHEMA))
        assert whitening.whiten(grid, whitening.fit(grid)).collect() == []


def test_extreme_entries_stay_exact_or_null(spark):
    rows = [(1, [3e38, 0.0], None, None), (2, [-3e38, 1.0], None, None), (3, [0.5, 7.0], None, None)]
    grid = whitening.on_grid(spark.createDataFrame(rows, SCHEMA))
    got = whitening.whiten(grid, whitening.fit(grid)).where(F.col("component") == 1).orderBy("vec_id").collect()
    assert [r.deviation for r in got][:2] == [None, None]
    assert got[0].whitened * got[1].whitened < 0


def test_clustered_eigenvalues_converge():
    random = np.random.default_rng(3)
    basis = np.linalg.qr(random.standard_normal((200, 200)))[0]
    spectrum = np.concatenate([[9, 9, 9], np.linspace(8, 7.9, 20), np.linspace(7.5, 0, 177)])
    matrix = basis * spectrum @ basis.T
    values, block = whitening.leading_eigenvectors(lambda q: matrix @ q, 200, 16)
    assert np.allclose(values, spectrum[:16], rtol=1e-12)
    assert np.linalg.norm(matrix @ block - block * values) < 1e-9
