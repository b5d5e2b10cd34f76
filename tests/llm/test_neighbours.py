"""Nearest neighbours against brute force over all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import neighbours
from starmart.llm.neighbours import embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def recall(rows: list[tuple], got: list, step: int, k: int = 5) -> float:
    rows = [(i, np.array(v, np.float32).astype(np.float64)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for i, v in rows:
        if i % step == 0:
            scores = (vectors * v).sum(axis=1) / (np.linalg.norm(vectors, axis=1) * np.linalg.norm(v))
            score_of = dict(zip(ids.tolist(), scores.tolist(), strict=True))
            true = sorted((-s, j) for j, s in score_of.items() if j != i)[:k]
            assert len(found[i]) == len(true)
            assert all(abs(score_of[j] - s) < 1e-12 for j, s in found[i])
            assert [(-round(s, 12), j) for j, s in found[i]] == sorted((-round(s, 12), j) for j, s in found[i])
            hits += sum(s >= -true[-1][0] - 1e-12 for _, s in found[i])
            total += len(true)
    return hits / total


def test_odd_rows_and_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 2.0, 3.0, 4.0] if i % 3 == 0 else rng.normal(size=4).tolist()) for i in range(3000)]
    rows += [(5000, None), (5010, [0.0] * 4), (5020, [1.0, None, 1.0, 1.0]), (5030, [float("nan"), 1.0, 1.0, 1.0]), (5040, [float("inf"), 1.0, 1.0, 1.0])]
    docs = spark.createDataFrame([(*r, None, "x") for r in rows] + [(None, [1.0, 2.0, 3.0, 4.0], "x", "x"), (5050, [1.0, 2.0], "x", "x")], SCHEMA)
    got = nearest_neighbours(docs, F.col("vec_id") % 10 == 0).collect()
    assert recall(rows, got, 10) >= 0.9
    copies = [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 30]
    assert copies == [0, 3, 6, 9, 12]


def test_few_rows(spark):
    docs = spark.createDataFrame([(0, [1.0, 0.0], "x", "x"), (1, [1.0, 1.0], "x", "x"), (2, [-1.0, 0.0], "x", "x")], SCHEMA)
    got = nearest_neighbours(docs, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == [(1, 1), (2, 2)]
    for none in (docs.limit(0), docs.where("vec_id = 9")):
        assert nearest_neighbours(none, F.col("vec_id") == 0).collect() == []


def test_recall_on_the_whole_table(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert recall(rows, embedding_neighbours(spark, f"{data_root}/sf0.1").collect(), 50) >= 0.9
