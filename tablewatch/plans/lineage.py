"""Lineage jobs over the stored build manifests: nodes, edges, graph, downstream assets,
depth distribution and the difference between the two newest builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.operators import lineage as ops
from tablewatch.sources.tables import read_table


def _manifests(spark, data_dir):
    return read_table(spark, data_dir, "manifest_nodes")


def _newest(spark, data_dir):
    return ops.newest_manifest(_manifests(spark, data_dir))


def lineage_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and snapshot nodes of the newest build manifest."""
    return ops.lineage_nodes(_newest(spark, data_dir))


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per listed dependency of each kept node of the newest manifest."""
    return ops.lineage_edges(_newest(spark, data_dir))


def lineage_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the deduplicated lineage graph with its in and out degree."""
    return ops.vertex_degrees(ops.lineage_edges(_newest(spark, data_dir)))


def downstream_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vertex as root, each descendant with its minimum hop count."""
    return ops.downstream_assets(ops.lineage_edges(_newest(spark, data_dir)))


def reach_both_ways(edges: DataFrame, smallest: int = 8192) -> DataFrame:
    """About how many other vertices lie downstream and upstream of every vertex."""
    turned = edges.select(F.col("downstream_node").alias("upstream_node"), F.col("upstream_node").alias("downstream_node"))
    down = ops.reach(edges, smallest).withColumnRenamed("reached", "descendants")
    up = ops.reach(turned, smallest).withColumnRenamed("reached", "ancestors")
    return (ops.vertex_degrees(edges).select("node_id").join(down, "node_id", "left").join(up, "node_id", "left")
            .select("node_id", F.coalesce("descendants", F.lit(0.0)).alias("descendants"), F.coalesce("ancestors", F.lit(0.0)).alias("ancestors")))


def lineage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much hangs on each asset, and on how much it depends, for graphs too large to list all pairs."""
    return reach_both_ways(ops.lineage_edges(_newest(spark, data_dir)))


def lineage_depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of descendants per upstream node and depth."""
    return (downstream_assets(spark, data_dir).groupBy("root", "depth")
            .agg(F.count("*").alias("descendants")))


def manifest_diff(manifests: DataFrame) -> DataFrame:
    """Nodes and distinct edges added or removed between the manifests with the second
    greatest and the greatest ``generated_at``; nothing when there is only one."""
    times = [r[0] for r in manifests.select("generated_at").distinct().orderBy(F.col("generated_at").desc()).limit(2).collect()]
    schema = "change string, item string, other string"
    if len(times) < 2:
        return manifests.sparkSession.createDataFrame([], schema)
    new_t, old_t = times
    old = manifests.where(F.col("generated_at") == F.lit(old_t))
    new = manifests.where(F.col("generated_at") == F.lit(new_t))
    on, nn = ops.lineage_nodes(old).select("node_id"), ops.lineage_nodes(new).select("node_id")
    oe, ne = ops.distinct_edges(ops.lineage_edges(old)), ops.distinct_edges(ops.lineage_edges(new))
    nodes_added = nn.join(on, "node_id", "left_anti").select(F.lit("node_added").alias("change"),
                                                              F.col("node_id").alias("item"), F.lit(None).cast("string").alias("other"))
    nodes_removed = on.join(nn, "node_id", "left_anti").select(F.lit("node_removed").alias("change"),
                                                                F.col("node_id").alias("item"), F.lit(None).cast("string").alias("other"))
    keys = ["upstream_node", "downstream_node"]
    edges_added = ne.join(oe, keys, "left_anti").select(F.lit("edge_added").alias("change"),
                                                         F.col("upstream_node").alias("item"), F.col("downstream_node").alias("other"))
    edges_removed = oe.join(ne, keys, "left_anti").select(F.lit("edge_removed").alias("change"),
                                                           F.col("upstream_node").alias("item"), F.col("downstream_node").alias("other"))
    return nodes_added.unionByName(nodes_removed).unionByName(edges_added).unionByName(edges_removed)


def lineage_manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the lineage between the two newest builds."""
    return manifest_diff(_manifests(spark, data_dir))


# Reference SQL (DuckDB) for the lineage jobs; the search uses a bounded recursive CTE.
NEWEST_MANIFEST_SQL = """
select * from manifest_nodes where generated_at = (select max(generated_at) from manifest_nodes)
qualify row_number() over (partition by invocation_id, node_id) = 1
"""
KEPT_NODES_SQL = f"""
select * from ({NEWEST_MANIFEST_SQL}) where json_extract_string(node_json, '$.resource_type') in ('model', 'snapshot')
"""
LINEAGE_NODES_SQL = f"""
select node_id, json_extract_string(node_json, '$.name') as name, json_extract_string(node_json, '$.resource_type') as resource_type,
  coalesce(json_extract_string(node_json, '$.schema'), '') as schema_name,
  coalesce(json_extract_string(node_json, '$.database'), '') as database_name,
  coalesce(list_sort(json_keys(json_extract(node_json, '$.columns'))), []::varchar[]) as columns,
  generated_at as captured_at
from ({KEPT_NODES_SQL})
"""
LINEAGE_EDGES_SQL = f"""
select unnest(json_extract_string(node_json, '$.depends_on.nodes[*]')) as upstream_node, node_id as downstream_node,
  generated_at as parsed_at
from ({KEPT_NODES_SQL})
"""
DISTINCT_EDGES_SQL = f"""
select distinct upstream_node, downstream_node from ({LINEAGE_EDGES_SQL})
where upstream_node is not null and downstream_node is not null
"""
LINEAGE_GRAPH_SQL = f"""
with e as ({DISTINCT_EDGES_SQL}), v as (
  select upstream_node as node_id, 0 as i, 1 as o from e union all select downstream_node, 1, 0 from e)
select node_id, sum(i)::bigint as in_degree, sum(o)::bigint as out_degree from v group by node_id
"""
DOWNSTREAM_ASSETS_SQL = f"""
with recursive e as ({DISTINCT_EDGES_SQL}),
walk(root, node, depth) as (
  select upstream_node, downstream_node, 1 from e
  union
  select w.root, e.downstream_node, w.depth + 1 from walk w join e on e.upstream_node = w.node
  where w.depth < (select count(*) from e))
select root, node as node_id, min(depth)::int as depth from walk where node <> root group by root, node
"""
LINEAGE_DEPTH_DISTRIBUTION_SQL = f"""
select root, depth, count(*) as descendants from ({DOWNSTREAM_ASSETS_SQL}) group by root, depth
"""
