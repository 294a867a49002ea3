"""Recall against all pairs, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from seatwise.llm.neighbours import nearest_neighbours


def test_recall_and_scores(spark):
    x = np.random.default_rng(1).standard_normal((3000, 16)) * np.linspace(0.5, 2, 3000)[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, F.col("vec_id") % 100 == 0, 10).collect()
    hits = 0
    for q in range(0, 3000, 100):
        near = x @ x[q]
        near[q] = -np.inf
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(abs(r.score - near[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.argsort(-near)[:10].tolist()))
    assert hits >= 0.9 * 300


def test_clustered_vectors_and_copies(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((40, 12)).repeat(60, axis=0) + 0.3 * rng.standard_normal((2400, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    copied = rows + [rows[7]] * 40
    frame = spark.createDataFrame(copied, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 60 == 0, 20).collect()
    hits = 0
    for q in range(0, 2400, 60):
        near = x @ x[q]
        near[q] = -np.inf
        mine = [r.vec_id for r in found if r.query_id == q]
        assert len(mine) == len(set(mine)) == 20
        hits += len(set(mine) & set(np.argsort(-near)[:20].tolist()))
    assert hits >= 0.9 * 800


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0, 0.0]), (5, [-1.0, 0.0]), (6, None), (7, [0.0, 0.0]),
            (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [None, 1.0]), (11, []), (12, [1.0]), (None, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit("clash"))
    found = nearest_neighbours(frame, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 1.0), (3, 1.0), (5, -1.0)]
    assert nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_few_vectors_fill_all_ranks(spark):
    x = np.random.default_rng(2).standard_normal((30, 6)) * 0.02
    x[:, 0] += np.where(np.arange(30) < 25, 1, -1)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, F.col("vec_id") >= 0, 20).groupBy("query_id").count().collect()
    assert len(found) == 30 and all(r["count"] == 20 for r in found)
