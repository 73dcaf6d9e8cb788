"""Neighbours against comparing every query with every vector."""

import numpy as np
from pyspark.sql import functions as F
from salesmart.llm.vector_search import nearest


def exact(ids, x, asked, k):
    out = {}
    for i in asked:
        scores = {}
        for q in x[ids == i]:
            for j, s in zip(ids.tolist(), (q * x).sum(axis=1), strict=True):
                if j != i:
                    scores[j] = max(scores.get(j, -np.inf), s)
        out[i] = sorted(scores, key=lambda j: (-scores[j], j))[:k]
    return out


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6000, 64)) * rng.uniform(0.8, 1.2, (6000, 1))
    x[1000:3000] = x[1000]
    ids = np.arange(6000)
    ids[5990:] = 5
    bad = [(7000, None), (7020, [0.0] * 64), (7040, [float("nan")] * 64), (7060, [None] * 64), (7080, [1.0]), (None, [1.0] * 64), (7100, [float("inf")] * 64), (7120, [])]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, x, strict=True)]
    df = spark.createDataFrame(rows + rows[:40] + bad, "vec_id long, embedding array<double>").repartition(4)
    got = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = exact(ids, x, range(0, 5990, 50), 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[i]) & set(want[i])) / 20 for i in want]) >= 0.9
    assert got[1000] == want[1000] == [*range(1001, 1021)]


def test_fewer_vectors_than_neighbours(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.5])], "vec_id long, embedding array<double>")
    got = nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 0.0), (2, -1.0)]
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
