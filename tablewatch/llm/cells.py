"""Comparing the rows of a group with each other, whatever its size: groups are dealt out in cells of bounded
weight, and each cell passes on links that connect its matching rows instead of all their pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.frames import stored


def deal_out(rows: DataFrame, keys: list[str], row_id: str, limit: int, weight: str = "1") -> DataFrame:
    """The rows of all groups of two or more, with the ``task`` that compares them.

    A group heavier than ``limit`` is cut into parts by ``row_id``, and every pair of parts is a cell: ``low`` and
    ``high`` name the parts, ``side`` tells them apart. Small groups share tasks of about ``limit``."""
    sizes = stored(rows.groupBy(*keys).agg(F.sum(F.expr(weight)).alias("_weight"), F.count("*").alias("_rows"))
                   .where("_rows > 1").withColumn("_parts", F.ceil(F.col("_weight") / limit)), "group-sizes")
    total = sizes.where("_parts = 1").agg(F.sum("_weight")).first()[0] or 0
    own = F.xxhash64(*keys)
    return (rows.join(sizes.drop("_weight", "_rows"), keys)
            .withColumn("_part", F.pmod(F.xxhash64(row_id), "_parts"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
            .withColumns({"low": F.least("_part", "_other"), "high": F.greatest("_part", "_other"), "side": F.col("_part") > F.col("_other")})
            .withColumn("task", F.when(F.col("_parts") == 1, F.pmod(own, F.lit(int(total // limit) + 24)))
                        .otherwise(F.xxhash64(own, "low", "high")))
            .drop("_parts", "_part", "_other"))


def connecting_links(group: np.ndarray, side: np.ndarray, matches: Callable[[np.ndarray, np.ndarray], np.ndarray]
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Positions of matching rows that connect all rows of a group which match directly or through others.

    ``group`` is sorted. Rows are compared with the next one of their group, then with the one after it and so on,
    all groups at once; two rows that are connected already are not compared. Where a group has two sides, only
    rows of different sides are. ``matches`` tells for two arrays of positions which pairs match."""
    root = np.arange(len(group))
    names, own = np.unique(group, return_inverse=True)
    later = np.bincount(own, side, len(names))
    split = ((later > 0) & (later < np.bincount(own, minlength=len(names))))[own]
    found: list[tuple[int, int]] = []

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    at, ahead = np.arange(len(group)), 1
    while len(at := at[:np.searchsorted(at, len(group) - ahead)]) and len(at := at[group[at] == group[at + ahead]]):
        a = at[(root[at] != root[at + ahead]) & (~split[at] | (side[at] != side[at + ahead]))]
        if len(a) and (hit := matches(a, a + ahead)).any():
            for x in a[hit].tolist():
                one, two = sorted((top(x), top(x + ahead)))
                if one != two:
                    root[two] = one
                    found.append((x, x + ahead))
            while (root != root[root]).any():
                root = root[root]
        ahead += 1
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]
