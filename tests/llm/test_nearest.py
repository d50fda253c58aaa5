"""Nearest vectors against brute force."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablewatch.llm import nearest
from tablewatch.llm.nearest import Forest, nearest_vectors


def test_neighbours_of_hot_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(600, 8)).round(3)
    vectors[100:300] = vectors[100]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).collect()
    assert len(got) == 30 * 20
    scores, hits = vectors @ vectors.T, 0
    for query in range(0, 600, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        best = [i for i in np.lexsort((np.arange(600), -scores[query].round(9))) if i != query][:20]
        hits += len({i for _, i, _ in own} & set(best))
        assert all(abs(score - scores[query, i]) < 1e-12 for _, i, score in own)
    assert hits >= 0.9 * len(got)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_a_query_meets_a_falling_share_of_a_growing_table():
    random, shares = np.random.default_rng(6), []
    for size in (1000, 4000, 16000):
        forest = Forest(random.normal(size=(size, 8)), trees=4, leaf=20)
        shares.append(sum(forest.sizes[node] for node in forest.search(random.normal(size=8), 500)) / size)
    assert shares[0] <= 0.52 and shares[1] <= 0.13 and shares[2] <= 0.04


def test_only_the_best_pairs_are_held(monkeypatch):
    monkeypatch.setattr(nearest, "PAIRS", 40)
    random = np.random.default_rng(7)
    vectors, wanted = random.normal(size=(300, 4)), random.normal(size=(9, 4))
    rows = pa.table({"leaf": np.arange(600) % 7, "key": np.arange(600) % 300, "vector": np.tile(vectors, (2, 1)).tolist()})
    queries = pa.table({"key": np.arange(9), "vector": wanted.tolist(), "leaves": [list(range(7))] * 9})
    found = nearest._best(rows, queries, 5).to_pylist()
    for query in range(9):
        assert [r["key"] for r in found if r["query"] == query] == np.argsort(-(vectors @ wanted[query]))[:5].tolist()
