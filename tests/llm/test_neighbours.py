"""The forest against exact search, and rows that take no part."""

import numpy as np

from touchline.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_and_order(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((2000, 16)).astype("f4") * rng.uniform(0.5, 2, (2000, 1)).astype("f4")
    d = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], SCHEMA)
    got = neighbours.nearest(d, d.where("vec_id % 20 = 0"), k=10, block_rows=300).collect()
    exact = points.astype("f8") @ points.astype("f8").T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(r.vec_id in np.argsort(-exact[r.query_id])[:10] for r in got)
    assert len(got) == 1000 and hits >= 900
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-12 for r in got)


def test_copies_ties_and_unusable_vectors(spark):
    same = [(i, [1.0, 0.0], "x") for i in range(40)]
    odd = [(50, None, "x"), (51, [0.0, 0.0], "x"), (52, [float("nan"), 1.0], "x"), (53, [None, 1.0], "x"), (54, [0.5, 0.5], "x")]
    d = spark.createDataFrame(same + odd, SCHEMA)
    got = neighbours.nearest(d, d.where("vec_id in (3, 30, 50, 51, 52, 53)"), k=5, share=1.0).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in (3, 30)}
    assert found == {3: [0, 1, 2, 4, 5], 30: [0, 1, 2, 3, 4]} and len(got) == 10
    assert neighbours.nearest(d.where("false"), d).count() == 0


def test_very_long_vectors_do_not_hide_directions(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((3000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[7] *= 1000
    points[100:140] *= 300
    d = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points.astype("f4"))], SCHEMA)
    got = neighbours.nearest(d, d.where("vec_id % 20 = 1"), k=60).collect()
    exact = points @ points.T
    np.fill_diagonal(exact, -np.inf)
    assert len(got) == 150 * 60 and sum(r.vec_id in np.argsort(-exact[r.query_id])[:60] for r in got) >= 0.9 * len(got)
    assert {r.query_id for r in got if r.vec_id == 7} >= {i for i in range(1, 3000, 20) if exact[i, 7] > 0}


def test_few_vectors_are_all_compared(spark):
    points = np.random.default_rng(5).standard_normal((15, 8)).astype("f4")
    d = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], SCHEMA)
    got = neighbours.nearest(d, d, k=20).collect()
    assert len({(r.query_id, r.vec_id) for r in got}) == len(got) == 15 * 14


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(6)
    points = [rng.standard_normal(3 if i % 4 else 5) for i in range(60)]
    d = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], "vec_id long, embedding array<double>, score string")
    got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(d, d.where("vec_id < 8"), k=4).collect()}
    alike = lambda q: [i for i, p in enumerate(points) if i != q and len(p) == len(points[q])]
    wanted = {q: sorted(alike(q), key=lambda i: -points[i] @ points[q])[:4] for q in range(8)}
    assert got == {(q, n + 1): i for q, found in wanted.items() for n, i in enumerate(found)}
