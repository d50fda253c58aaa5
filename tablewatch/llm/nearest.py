"""Nearest vectors by inner product from a forest of random-projection trees.

Trees are grown on a bounded sample; every row is then indexed. A query walks all trees through one shared queue
that always opens the most promising branch next, and is compared exactly with the rows of the leaves it reaches.
An extra coordinate makes all vectors equally long, so that the largest inner product is the smallest distance."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.frames import stored


PAIRS = 500_000  # pairs of a query and a row held at a time


class Forest:
    """``trees`` random-projection trees over ``sample``, split at the median until ``leaf`` rows are left.

    Nodes of all trees are numbered in a row; ``left`` and ``right`` are -1 at leaves."""

    def __init__(self, sample: np.ndarray, trees: int, leaf: int, seed: int = 3):
        random = np.random.default_rng(seed)
        normals, cuts, left, right, self.sizes = [], [], [], [], []
        self.roots = []

        def grow(rows: np.ndarray) -> int:
            node = len(cuts)
            a, b = random.choice(len(sample), 2) if len(rows) < 2 else rows[random.choice(len(rows), 2, replace=False)]
            normal = sample[a] - sample[b]
            normal /= np.linalg.norm(normal) or 1
            side = sample[rows] @ normal
            cut = float(np.median(side)) if len(rows) else 0.0
            normals.append(normal)
            cuts.append(cut)
            left.append(-1)
            right.append(-1)
            self.sizes.append(len(rows))
            above = side > cut
            if len(rows) > leaf and above.any():  # equal rows stay together
                left[node] = grow(rows[~above])
                right[node] = grow(rows[above])
            return node

        for _ in range(trees):
            self.roots.append(grow(np.arange(len(sample))))
        self.normals, self.cuts = np.array(normals), np.array(cuts)
        self.left, self.right = np.array(left), np.array(right)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        out = np.empty((len(vectors), len(self.roots)), dtype=np.int32)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while (inner := self.left[node] >= 0).any():
                at = np.flatnonzero(inner)
                own = node[at]
                above = np.einsum("ij,ij->i", vectors[at], self.normals[own]) > self.cuts[own]
                node[at] = np.where(above, self.right[own], self.left[own])
            out[:, tree] = node
        return out

    def search(self, vector: np.ndarray, rows: int) -> list[int]:
        """The most promising leaves of all trees that together hold ``rows`` rows."""
        margins = (self.normals @ vector - self.cuts).tolist()
        queue = [(-np.inf, root) for root in self.roots]
        found, seen = [], 0
        while queue and seen < rows:
            bound, node = heapq.heappop(queue)
            if self.left[node] < 0:
                found.append(node)
                seen += self.sizes[node]
                continue
            margin = margins[node]
            heapq.heappush(queue, (max(bound, -margin), int(self.right[node])))
            heapq.heappush(queue, (max(bound, margin), int(self.left[node])))
        return found


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null or empty, all components finite, not all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _ranked(asked: np.ndarray, row: np.ndarray, score: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best pairs of every query, each pair once; equal scores go by key."""
    order = np.lexsort((keys[row], row, asked))
    order = order[np.diff(asked[order] * len(keys) + row[order], prepend=-1) != 0]  # several trees find the same row
    order = order[np.lexsort((keys[row[order]], -score[order], asked[order]))]
    own = asked[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < k]


def _best(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best distinct vectors for each query among the leaves of one cell that it reaches.

    Leaves are gone through one after another. Of the pairs found, only the best of each query are kept, and only pairs
    that reach the worst of them are added."""
    if not len(rows) or not len(queries):  # a cell that no query reaches, or without rows
        return pa.table({"query": pa.array([], pa.int64()), "key": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    wanted, leaves = _matrix(queries.column("vector")), rows.column("leaf").to_numpy()
    keys, first, place = np.unique(rows.column("key").to_numpy(), return_index=True, return_inverse=True)
    vectors = _matrix(rows.column("vector").take(pa.array(first)))
    order = np.argsort(leaves, kind="stable")
    names, starts = np.unique(leaves[order], return_index=True)
    groups = dict(zip(names.tolist(), np.split(place[order], starts[1:])))
    reached = queries.column("leaves").combine_chunks()
    query = np.repeat(np.arange(len(reached)), np.asarray(pc.list_value_length(reached)))
    leaf = reached.flatten().to_numpy()
    order = np.argsort(leaf, kind="stable")
    names, starts = np.unique(leaf[order], return_index=True)
    least = np.full(len(wanted), -np.inf)
    asked, row, score = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
    waiting, size = [], 0

    def settle() -> None:
        nonlocal asked, row, score, waiting, size
        asked, row, score = (np.concatenate(c) for c in zip((asked, row, score), *waiting))
        kept = _ranked(asked, row, score, keys, k)
        asked, row, score, waiting, size = asked[kept], row[kept], score[kept], [], 0
        full = np.flatnonzero(np.bincount(asked, minlength=len(wanted)) == k)
        least[full] = score[np.searchsorted(asked, full, side="right") - 1] - 1e-12

    for name, asking in zip(names.tolist(), np.split(query[order], starts[1:])):
        if (own := groups.get(name)) is None:
            continue
        for low in range(0, len(own) * len(asking), PAIRS):  # a part of the queries at a time, if there are many pairs
            part = asking[low // len(own):(low + PAIRS) // len(own)]
            scores = wanted[part] @ vectors[own].T
            i, j = np.nonzero(scores >= least[part, None])
            waiting.append((part[i], own[j], scores[i, j]))
            size += len(i)
            if size > PAIRS:
                settle()
    settle()
    score = np.einsum("ij,ij->i", wanted[asked], vectors[row])
    return pa.table({"query": queries.column("key").take(pa.array(asked)), "key": keys[row], "score": score})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 12, leaf: int = 60,
                    sample: int = 20_000, compared: int = 30_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` rows found nearest to each row for which
    ``is_query`` holds, itself excluded; ties go to the smaller ``vec_id``.

    The forest is fitted to ``sample`` distinct vectors; every row is indexed. A query opens leaves until they hold
    ``compared`` rows, over all trees, whatever the size of the table. Vectors without a direction and rows without ``vec_id`` take
    no part. Equal vectors are searched once, and only the ``k + 1`` smallest ids of each can be among the results."""
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.select("vec_id", "vector").distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = stored(few.groupBy("vector").agg(F.min("vec_id").alias("key"), F.collect_list("vec_id").alias("ids")), "vectors")
    chosen = distinct.select("vector").orderBy(F.xxhash64("key")).limit(sample).toArrow()
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = distinct.agg(F.count("*"), F.max(squares)).first()

    def equally_long(matrix: np.ndarray) -> np.ndarray:
        rest = np.maximum(0, (longest or 0) - np.einsum("ij,ij->i", matrix, matrix))
        return np.column_stack([matrix, np.sqrt(rest)])

    points = equally_long(_matrix(chosen.column("vector"))) if count else np.zeros((1, 2))
    forest = Forest(points, trees, leaf)
    cells = int(count * trees // 200_000) + 12

    def index(batches):
        for batch in batches:
            found = forest.leaves(equally_long(_matrix(batch.column("vector"))))
            at = pa.array(np.repeat(np.arange(batch.num_rows), trees))
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), batch.column("key").take(at),
                                              batch.column("vector").take(at)], names=["leaf", "key", "vector"])

    kind = distinct.schema["vector"].dataType.simpleString()
    indexed = stored(distinct.select("key", "vector").mapInArrow(index, f"leaf int, key long, vector {kind}"), "leaves")
    # A leaf can hold many rows that the sample knew little of: it is split, and queries visit all its parts.
    sizes = {row["leaf"]: row["count"] for row in indexed.groupBy("leaf").count().collect()}  # leaves are as few as the sample
    parts = {leaf: size // 50_000 + 1 for leaf, size in sizes.items() if size > 50_000}
    forest.sizes = [sizes.get(node, 0) for node in range(len(forest.cuts))]

    def walk(batches):
        for batch in batches:
            at, cell, leaves = [], [], []
            matrix = _matrix(batch.column("vector"))
            for i, point in enumerate(np.column_stack([matrix, np.zeros(len(matrix))])):
                reached: dict[int, list[int]] = {}
                for node in forest.search(point, compared):
                    for part in range(parts.get(node, 1)):
                        reached.setdefault((node + part) % cells, []).append(node)
                at += [i] * len(reached)
                cell += reached
                leaves += reached.values()
            at = pa.array(at, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), batch.column("key").take(at), batch.column("vector").take(at),
                                              pa.array(leaves, pa.list_(pa.int32()))], names=["cell", "key", "vector", "leaves"])

    splits = F.lit(1)
    for node, n in parts.items():
        splits = F.when(F.col("leaf") == node, n).otherwise(splits)
    dealt = indexed.withColumn("cell", F.pmod(F.col("leaf") + F.pmod(F.xxhash64("key"), splits), F.lit(cells)).cast("int"))
    queries = stored(rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct()
                     .join(distinct.select("vector", "key"), "vector").select("query_id", "key"), "queries")
    asking = (distinct.join(queries.select("key").distinct(), "key", "left_semi").select("key", "vector")
              .repartition(cells, "key").mapInArrow(walk, f"cell int, key long, vector {kind}, leaves array<int>"))
    best = (dealt.groupBy("cell").cogroup(asking.groupBy("cell"))
            .applyInArrow(lambda left, right: _best(left, right, k + 1), "query long, key long, score double")
            .groupBy("query", "key").agg(F.max("score").alias("score")))
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    best = best.withColumn("place", F.row_number().over(by_query)).where(F.col("place") <= k + 1)
    found = (best.join(distinct.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
             .join(queries.withColumnRenamed("key", "query"), "query").where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
