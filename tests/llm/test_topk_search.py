from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import topk_search
from tablewright.llm.topk_search import best_inner_products, top_inner_products


def brute_force(vectors: dict[int, list[float]], queries: list[int], k: int, scale: int = 1024) -> list[tuple]:
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_trees_find_what_brute_force_finds(size):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    data = np.floor(1024 * size * (centres[rng.integers(0, 12, 1500)] + 0.05 * rng.normal(size=(1500, 8)))).astype(np.int64)
    data[300:700] = data[299]  # many copies tie
    ids = np.arange(0, 3000, 2)
    got = best_inner_products(data[:90], ids[:90], data, ids, 10)
    exact = data[:90].astype(object) @ data.T.astype(object)
    for q in range(90):
        want = sorted((-exact[q, j], ids[j]) for j in range(1500) if j != q)[:10]
        rows = got[got.query_id == ids[q]].sort_values(["score", "vec_id"], ascending=[False, True])
        assert [(-s, i) for s, i in zip(rows.score, rows.vec_id, strict=True)] == want


def test_blocks_nulls_and_ties(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "DATA_BLOCK", 40)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 5)
    rng = np.random.default_rng(2)
    good = {i: [float(np.float32(x)) for x in rng.normal(size=4)] for i in range(150)}
    good |= {i: good[3] for i in range(200, 215)}
    odd = {300: None, 310: [], 320: [1.0, None, 0.0, 0.0], 330: [math.nan, 1.0, 1.0, 1.0], 340: [math.inf, 0.0, 0.0, 0.0]}
    rows = spark.createDataFrame([(i, v, 7) for i, v in (good | odd).items()], "vec_id long, embedding array<float>, rank int")
    got = top_inner_products(rows, F.col("vec_id") % 10 == 0, k=5).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == brute_force(good, [i for i in good if i % 10 == 0], 5)
    assert top_inner_products(rows.limit(0), F.lit(True)).count() == 0


def test_fewer_vectors_than_asked_for(spark):
    rows = spark.createDataFrame([(1, [1.0]), (2, [0.5]), (3, [0.5, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_inner_products(rows, F.lit(True)).collect())) == [(1, 1, 2, 524288), (2, 1, 1, 524288)]
