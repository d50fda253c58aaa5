"""Connected components of a link table, without gathering a group or the graph in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.frames import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it reaches) for every node of ``links`` (longs ``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest one,
    then its smaller neighbours. Links only ever move to smaller nodes, so their number never grows, and the
    rounds needed grow with the logarithm of the longest chain. Nodes with many links cost one partial minimum
    per task, and the join that follows can be split."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        near = _both_ways(links)
        least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                                  .alias("a"), F.col("m").alias("b"))
        links = stored(smaller.distinct(), "links")
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = links.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
    return roots.union(roots.select("root", "root").distinct())
