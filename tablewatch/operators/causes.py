"""Causes and consequences among alarms of one day, by the lineage between the alarmed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablewatch.functions.names import norm_name
from tablewatch.operators.lineage import downstream_assets
from tablewatch.session import work_dir


def alarm_root_causes(alarms: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each alarm (``alarm_date``, ``model_name``) and node of that name: how many other alarmed nodes of the day lie
    upstream and downstream, the nearest one upstream, and whether the alarm is a root cause, having none upstream.

    Names are compared trimmed and in lower case; a model without a node keeps one row and is its own cause. The graph is
    searched once, from the alarmed nodes only, through models with and without alarm; nodes on a cycle are upstream
    of each other. Days are then joined with the found pairs, in which a hot node can be split."""
    spark = alarms.sparkSession
    named = nodes.select("node_id", norm_name("name").alias("__name"))
    rows = (alarms.select("alarm_date", "model_name").distinct().withColumn("__name", norm_name("model_name"))
            .join(named, "__name", "left").drop("__name"))
    path = f"{work_dir(spark, 'alarms')}/nodes"
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    alarmed = rows.where("node_id IS NOT NULL").select("alarm_date", "node_id").distinct()
    ever = alarmed.select("node_id").distinct()
    reached = downstream_assets(edges, ever.withColumnRenamed("node_id", "root")).join(ever, "node_id", "left_semi")
    pairs = (alarmed.withColumnRenamed("node_id", "root").join(reached, "root").join(alarmed, ["alarm_date", "node_id"], "left_semi"))
    nearest = F.min(F.struct(F.col("depth").alias("hops"), F.col("root").alias("nearest_upstream")))
    upstream = pairs.groupBy("alarm_date", "node_id").agg(F.count("*").cast("int").alias("alarmed_upstream"), nearest.alias("__nearest"))
    downstream = (pairs.groupBy("alarm_date", F.col("root").alias("node_id")).agg(F.count("*").cast("int").alias("alarmed_downstream")))
    out = rows.join(upstream, ["alarm_date", "node_id"], "left").join(downstream, ["alarm_date", "node_id"], "left")
    return out.select("alarm_date", "model_name", "node_id", F.coalesce("alarmed_upstream", F.lit(0)).alias("alarmed_upstream"),
                      F.coalesce("alarmed_downstream", F.lit(0)).alias("alarmed_downstream"), "__nearest.nearest_upstream", "__nearest.hops",
                      F.col("alarmed_upstream").isNull().alias("is_root_cause"))
