"""Hard negatives: for an anchor and each of its positives, rows of other labels that score nearly as high.

Rows are searched in buckets of falling vector length. What an anchor still looks for bounds the angle between it and
the rows of a bucket, and so the values that a row can have at the anchor's largest coordinates. Each bucket holds
its coordinates in sorted lists; the rows in the feasible range of one list are checked against the ranges of the
others, and what is left is scored exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.frames import stored

BUCKET = 1024
FOCUS = 4
CELL_ROWS, BLOCK_ANCHORS = 50_000, 20_000


class LengthBuckets:
    """Rows by falling length, in buckets with a sorted list for every coordinate."""

    def __init__(self, rows: pa.Table):
        ids, labels, vectors = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("vector"))
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        order = np.lexsort((ids, -lengths))
        self.ids, self.labels, self.vectors, self.lengths = ids[order], labels[order], vectors[order], lengths[order]
        # Products of whole numbers this small are exact in double precision, which is faster.
        self.exact = self.vectors.astype(float) if len(ids) and lengths.max() < 1 << 25 else self.vectors
        units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.buckets = []
        for low in range(0, len(ids), BUCKET):
            own = units[low:low + BUCKET]
            by_value = np.argsort(own, axis=0)
            self.buckets.append((low, own, by_value, np.take_along_axis(own, by_value, axis=0)))

    def reaching(self, bucket: int, anchor: np.ndarray, length: float, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the rows of a bucket that may reach ``bound``; no other row of the bucket can."""
        low, units, by_value, values = self.buckets[bucket]
        left = np.arange(len(units))
        if bound > 0:
            least = bound / (length * self.lengths[low]) * (1 - 1e-9)
            angle = np.arccos(min(1.0, least))
            focus = np.argsort(-np.abs(anchor))[:FOCUS]
            towards = np.arccos(np.clip(anchor[focus] / length, -1, 1))
            lows, highs = np.cos(np.minimum(np.pi, towards + angle)) - 1e-9, np.cos(np.maximum(0, towards - angle)) + 1e-9
            ranges = [(np.searchsorted(values[:, f], a), np.searchsorted(values[:, f], b, side="right")) for f, a, b in zip(focus, lows, highs)]
            shortest = min(range(len(ranges)), key=lambda i: ranges[i][1] - ranges[i][0])
            left = by_value[slice(*ranges[shortest]), focus[shortest]]
            own = units[left[:, None], focus]
            left = left[((own >= lows) & (own <= highs)).all(axis=1)]
        places = low + left
        return places, (self.exact[places] @ anchor.astype(self.exact.dtype)).astype(np.int64)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, k: int, windows: list[tuple[int | None, int | None]]) -> list[np.ndarray]:
        """For each window of scores (lowest and highest, None for open), the places of the ``k`` best allowed rows in it,
        equal scores by id."""
        length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in windows]
        bounds = [-np.inf if low is None else low for low, _ in windows]
        for bucket, (first, *_) in enumerate(self.buckets):
            bound = min(bounds)
            if bound > length * self.lengths[first] * (1 + 1e-9):
                break
            places, scores = self.reaching(bucket, anchor, length, bound)
            keep = allowed[places]
            places, scores = places[keep], scores[keep]
            for i, (_, high) in enumerate(windows):
                hit = scores >= bounds[i] if high is None else (scores >= bounds[i]) & (scores <= high)
                if not hit.any():
                    continue
                place, score = np.concatenate([found[i][0], places[hit]]), np.concatenate([found[i][1], scores[hit]])
                order = np.lexsort((self.ids[place], -score))[:k]
                found[i] = place[order], score[order]
                if len(order) == k:
                    bounds[i] = int(score[order[-1]])
        return found


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of whole numbers as rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.astype(np.int64).reshape(len(column), -1 if len(column) else 1)


def _table(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.empty(0, dtype=np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one cell that share an anchor's label."""
    cell, out = LengthBuckets(rows), []
    for vec_id, label, vector in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), matrix(anchors.column("vector"))):
        [(place, score)] = cell.best(vector, (cell.labels == label) & (cell.ids != vec_id), k, [(None, None)])
        out.append((np.full(len(place), vec_id), cell.ids[place], score))
    return _table(out, ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, share: int) -> pa.Table:
    """The ``k`` best rows of one cell with another label, for each score of an anchor's positives."""
    cell, out = LengthBuckets(rows), []
    for vec_id, label, vector, reached in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(),
                                              matrix(anchors.column("vector")), anchors.column("reached").to_pylist()):
        windows = [(-(-share * score // 100), score) for score in reached]
        for score, (place, own) in zip(reached, cell.best(vector, cell.labels != label, k, windows)):
            out.append((np.full(len(place), vec_id), np.full(len(place), score), cell.ids[place], own))
    return _table(out, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def usable(vector: Column) -> Column:
    """True for vectors whose components are all present and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0), F.lit(False))


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, share: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product with the anchor, of vectors with every component x as floor(``scale`` * x). An anchor's
    positives are the ``k`` best other rows of its label; the negatives of each are the ``k`` best rows of other labels
    that reach at least ``share`` per cent of the positive's score and don't exceed it. Ties go to the smaller
    ``vec_id``. A positive with a score below zero has no negatives.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part. Of rows that share
    a ``vec_id``, the one with the smallest label and vector counts. All vectors have the same number of components."""
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    rows = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"),
                                                                         F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("row")))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole-vectors")
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    cells, blocks = count // CELL_ROWS + 12, asking // BLOCK_ANCHORS + 1

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(anchors: DataFrame, compare, schema: str) -> DataFrame:
        """Every block of anchors meets every cell of rows once."""
        dealt = (rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int").alias("cell"))
                 .withColumn("block", numbers(blocks)))
        anchors = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("cell", numbers(cells))
        return (anchors.groupBy("cell", "block").cogroup(dealt.groupBy("cell", "block"))
                .applyInArrow(compare, schema))

    anchors = stored(rows.where("asks").select("vec_id", "label", "vector"), "anchors")
    near = search(anchors, lambda a, b: _positives(a, b, k), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = stored(near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place"), "positives")
    reached = (positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_set("positive_score").alias("reached")))
    found = search(anchors.join(reached, "vec_id"), lambda a, b: _negatives(a, b, k, share),
                   "anchor_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return positives.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

