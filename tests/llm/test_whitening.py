"""Whitening against numpy's eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from touchline.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_spectrum_with_equal_and_constant_directions():
    rng = np.random.default_rng(1)
    points = (rng.standard_normal((300, 12)) * np.arange(12)).astype(np.int64)
    points[:, 4], points[:, 5] = 7, points[:, 6]
    halves = Spectrum(12), Spectrum(12)
    for i, point in enumerate(points):
        halves[i > 100].add(point)
    halves[0].merge(halves[1])
    whole = halves[0]
    scatter = np.cov(points.T, bias=True) * len(points)
    assert whole.count == 300 and (whole.total == points.sum(0)).all()
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(12), atol=1e-12)
    assert np.allclose(whole.basis * whole.values @ whole.basis.T, scatter, atol=1e-9 * scatter.max())


def test_coordinates_equal_those_of_the_whole_covariance(spark):
    points = np.random.default_rng(2).standard_normal((500, 9)).astype("f4") * np.linspace(1, 3, 9).astype("f4")
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(500 + i, points[0].tolist(), "copy") for i in range(200)]
    rows += [(900, None, "x"), (901, [1.0] * 8 + [None], "x"), (902, [float("inf")] * 9, "x")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), components=3, task_rows=60).toPandas()
    x = np.floor(points.astype("f8") * 256).astype(np.int64)
    n, total = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - total / n) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert found.shape == (700, 3) and np.allclose(found[500:], found[0])
    assert np.allclose(np.abs(found[:500]), np.abs(white), atol=1e-9)
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist()[:500] == ((n * x - total) ** 2).sum(1).tolist()
    assert np.allclose(got.groupby("component").explained.first(), values[:-4:-1] / values.sum())
    assert (got.n == n).all() and got.identity_error.max() < 1e-9


def test_odd_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.where("false")).count() == 0
    line = whiten(spark.createDataFrame([(0, [0.0, 1.0], "x"), (1, [1.0, 1.0], "x")], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in line) == [(0, 1, 1.0), (1, 1, 1.0)]
    with pytest.raises(ValueError):
        whiten(same.unionByName(spark.createDataFrame([(9, [1.0], "x")], SCHEMA)))
