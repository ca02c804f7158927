"""Whitening against a plain eigendecomposition, and its counts of eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from offerlake.llm.whitening import eigenvalues_above, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def test_counts_eigenvalues():
    random = np.random.default_rng(1)
    for size in (1, 2, 3, 8, 40):
        matrix = random.standard_normal((size, size))
        matrix += matrix.T
        if size == 3:
            matrix = np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 0.5]])
        values = np.linalg.eigvalsh(matrix)
        for shift in random.uniform(values[0] - 1, values[-1] + 1, 20):
            assert eigenvalues_above(matrix, shift) == (values > shift).sum()


def test_leading_components():
    random = np.random.default_rng(2)
    basis = np.linalg.qr(random.standard_normal((30, 30)))[0]
    for spectrum in (np.geomspace(1e4, 1e-3, 30), np.r_[5, 5 - 1e-7, 5 - 2e-7, np.linspace(4.9, 0, 27)], np.r_[3, 3, 3, np.ones(27)]):
        matrix = (basis * spectrum) @ basis.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading_components(matrix, 4)
        assert np.allclose(values, spectrum[:4], rtol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * spectrum[0])
        assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-8)
    assert leading_components(np.zeros((3, 3)), 4)[0].tolist() == [0, 0, 0]


def test_whitened_vectors(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.5] + 1).astype(np.float32)
    rows = [(i, v.tolist(), 1, "a") for i, v in enumerate(vectors)]
    # A vector that very many rows share counts once; odd rows are left out.
    rows += [(1000 + i, vectors[0].tolist(), 1, "a") for i in range(200)]
    bad = [None, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], []]
    table = spark.createDataFrame(rows + [(5000 + i, v, None, None) for i, v in enumerate(bad)] + [(None, vectors[1].tolist(), 1, "a")], SCHEMA)
    found = whiten(table).toPandas()
    assert len(found) == 4 * 501 and found["n"].eq(300).all()
    x = np.floor(vectors.astype(float) * 256)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for component in range(1, 5):
        own = found[found["component"] == component].dropna(subset="id").set_index("id").sort_index()
        wanted = (x - x.mean(axis=0)) @ directions[:, -component] / np.sqrt(values[-component])
        given = own["whitened"].to_numpy()
        assert np.allclose(np.abs(given[:300]), np.abs(wanted), atol=1e-9) and abs(given[:300] @ wanted) == pytest.approx(300)
        assert np.allclose(given[300:], given[0])
        assert own["explained"].iloc[0] == pytest.approx(values[-component] / values.sum())
        assert own["deviation"].tolist()[:300] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()
    assert found["identity_error"].max() < 1e-9


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1, "a"), (2, [1.0, 2.0], 1, "a")], SCHEMA)
    rows = whiten(table).collect()
    assert len(rows) == 4 and all(r["whitened"] is None and r["explained"] is None and r["deviation"] == 0 for r in rows)
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.selectExpr("vec_id", "array(1e15D) embedding").union(table.selectExpr("vec_id", "array(-1e15D)"))).first()["deviation"] is None
