"""Hard negatives against scoring all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tablewatch.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int, row string, cell int"


def all_pairs(ids, labels, vectors, anchors, k=5):
    whole, out = np.floor(256 * vectors).astype(int), []
    for a in anchors:
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:k]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:k]
            out += [(ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits)]
    return sorted(out)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "BUCKET", 16)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 10)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(12, 6))[random.integers(0, 12, 500)] + 0.3 * random.normal(size=(500, 6))
    vectors *= random.uniform(0.2, 3, size=(500, 1))
    vectors[100:250] = vectors[100]  # one vector is very common
    labels = random.integers(0, 3, 500)
    vectors[499], labels[499] = -5, 7  # an anchor without rows of its label
    rows = [(i, v.tolist(), int(n), "x", 1) for i, (v, n) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1, "", 0), (901, [float("nan")] * 6, 1, "", 0), (902, [None] + [9.0] * 5, 1, "", 0), (903, [9.0] * 6, None, "", 0),
           (None, [9.0] * 6, 1, "", 0), (904, [float("inf")] * 6, 1, "", 0)]
    table = spark.createDataFrame(rows + odd + rows[:20], SCHEMA)
    got = mining.hard_negatives(table, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 499))
    assert sorted(map(tuple, got.collect())) == all_pairs(np.arange(500), labels, vectors, [*range(0, 500, 20), 499])


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_only_rows_that_cannot_reach_the_bound_are_left_out():
    random = np.random.default_rng(4)
    vectors = np.floor(256 * random.normal(size=(3000, 8))).astype(int)
    table = mining.pa.table({"vec_id": np.arange(3000), "label": np.zeros(3000, dtype=int), "vector": vectors.tolist()})
    cell = mining.LengthBuckets(table)
    anchor = vectors[7]
    bound = np.sort(vectors @ anchor)[-10]
    places = np.concatenate([cell.reaching(b, anchor, np.linalg.norm(anchor), bound)[0] for b in range(len(cell.buckets))
                             if bound <= np.linalg.norm(anchor) * cell.lengths[b * mining.BUCKET]])
    assert set(np.flatnonzero(vectors @ anchor >= bound)) <= set(cell.ids[places]) and len(places) < 2000
