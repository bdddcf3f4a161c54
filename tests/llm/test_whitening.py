"""Whitening and its eigenvectors against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm.whitening import leading_eigenvectors, whiten


@pytest.mark.parametrize("values", [
    np.r_[50, 30, 20, 10, np.linspace(1.2, 1, 60)], np.r_[50, 30, 20, 10, np.linspace(1.2, 1, 396)], 0.97 ** np.arange(500),
    np.array([3.0, 2, 1]), np.r_[3, 2, 1, np.zeros(200)], np.r_[np.full(12, 2.0), np.ones(150)]])
def test_eigenvectors_are_exact_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenvectors(lambda w: matrix @ w, len(values), 8)
    assert abs(found - np.sort(values)[::-1][:8]).max() < 1e-13 * values.max()
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-13 * values.max()
    assert abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_whitened_vectors_equal_a_dense_computation(spark):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((700, 12)) * np.linspace(3, 1, 12) + 5).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(0, data[0].tolist()), (None, data[1].tolist())]
    left_out = [(-1, None), (-2, []), (-3, [1.0]), (-4, [None] * 12), (-5, [float("nan")] * 12), (-6, [float("inf")] * 12)]
    frame = spark.createDataFrame(rows + left_out, "vec_id long, embedding array<float>").selectExpr("*", "1 AS x", "2 AS component")
    got = whiten(frame.repartition(4), block=100).toPandas()
    x = np.floor(1024 * np.array([v for _, v in rows])) + 100_000
    off = x - x.mean(0)
    values, axes = np.linalg.eigh(off.T @ off / len(x))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = off @ axes / np.sqrt(values)
    assert len(got) == 8 * len(rows) and set(got["n"]) == {len(rows)} and got["identity_error"].max() < 1e-12
    one = got[got["component"] == 1]
    exact = {k: int(((len(x) * a.astype(int) - x.astype(int).sum(0)) ** 2).sum()) for (k, _), a in zip(rows, x)}
    assert all(exact[None if np.isnan(k) else int(k)] == d for k, d in zip(one["vec_id"], one["deviation"]))
    for component in range(8):
        part = got[got["component"] == component + 1].dropna(subset="vec_id").drop_duplicates("vec_id").sort_values("vec_id")
        assert abs(abs(part["whitened"].to_numpy()) - abs(want[:700, component])).max() < 1e-11
        assert abs(part["explained"].iloc[0] - values[component] / (off ** 2).sum() * len(x)) < 1e-14


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_vectors_without_variance_give_no_rows(spark, rows):
    out = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert out.count() == 0 and out.columns[:2] == ["vec_id", "component"]
