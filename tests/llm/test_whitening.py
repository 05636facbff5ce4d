"""Spectral components against numpy's own, and whitened vectors against a plain computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from registry_engine.llm import whitening
from registry_engine.llm.spectral import eigen_components


@pytest.mark.parametrize("kind", ["random", "graded", "equal", "clusters", "low rank", "zero", "one", "diagonal"])
def test_components_equal_numpys(kind):
    rng = np.random.default_rng(2)
    q = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    values = {"random": rng.random(40), "graded": 10.0 ** -np.arange(40), "equal": np.full(40, 3.0),
              "clusters": np.repeat([5.0, 1.0, 1e-3, 0.0], 10), "low rank": np.r_[rng.random(5), np.zeros(35)],
              "zero": np.zeros(40), "one": np.ones(40), "diagonal": np.arange(40.0)}[kind]
    a = np.array([[2.0]]) if kind == "one" else np.diag(values) if kind == "diagonal" else (q * values) @ q.T
    a = (a + a.T) / 2
    value, vector = eigen_components(a)
    size = max(1e-300, np.linalg.norm(a))
    assert np.abs(value - np.linalg.eigvalsh(a)[::-1]).max() <= 1e-13 * size
    assert np.abs(vector.T @ vector - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ vector - vector * value).max() <= 1e-13 * size


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((900, 12)) @ rng.standard_normal((12, 12)) + 5).astype(np.float32)
    points[200:500] = points[200]
    odd = [(1000, None), (1001, []), (1002, [None] * 12), (1003, [float("nan")] * 12), (1004, [float("inf")] * 12),
           (1005, [1.0, 2.0]), (1006, [3.0, 2.0]), (1007, [9.0])]
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(points)] + [(*r, None) for r in odd]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    found = whitening.whiten(vectors.repartition(3)).toPandas()
    assert set(found["vec_id"]) == {*range(900), 1005, 1006}
    x = [[math.floor(1024 * float(c)) + 100000 for c in p] for p in points]
    sums = [sum(c) for c in zip(*x)]
    y = np.array(x) - np.array(sums) / 900
    covariance = y.T @ y / 900
    value = np.linalg.eigvalsh(covariance)[::-1]
    mine = found[found["vec_id"] < 900].sort_values(["vec_id", "component"])
    assert len(mine) == 900 * 8 and set(mine["n"]) == {900}
    assert mine["deviation"].tolist()[::8] == [sum((900 * c - s) ** 2 for c, s in zip(p, sums)) for p in x]
    white = mine["whitened"].to_numpy().reshape(900, 8)
    assert np.abs(white.T @ white / 900 - np.eye(8)).max() < 1e-9 and mine["identity_error"].max() < 1e-9
    assert np.allclose(mine["explained"].to_numpy()[:8], value[:8] / value.sum(), rtol=1e-9)
    unit = np.linalg.eigh(covariance)[1][:, ::-1][:, :8]
    plain = y @ unit / np.sqrt(value[:8])
    assert np.abs(np.abs(plain) - np.abs(white)).max() < 1e-8
    assert whitening.whiten(vectors.limit(0)).count() == 0
