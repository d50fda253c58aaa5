"""The daily model build: staging views, dimension and fact tables, both type-2 snapshots
and the build manifest, followed by the declared and singular data tests of the marts."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.functions.ids import hashed_uuid
from tablewatch.operators import checks
from tablewatch.plans import loading
from tablewatch.plans.stored import side_by_side
from tablewatch.plans.validation import MARKET_SEGMENTS, negative_price_predicate
from tablewatch.plans.warehouse import (CUSTOMER_COLUMNS, LINEITEM_COLUMNS, ORDER_COLUMNS, PART_COLUMNS, SUPPLIER_COLUMNS, Warehouse,
                                        dimension, fact_lineitem_of, fact_orders_of)
from tablewatch.session import work_dir
from tablewatch.sources.tables import table_path

BUILD_AT = datetime(2026, 12, 1, 0, 0, 0)

# The models of the build and their upstream nodes (sources are the raw tables).
MODEL_DEPENDENCIES = {
    "stg_customer": ["source.tablewatch.raw.customer"],
    "stg_supplier": ["source.tablewatch.raw.supplier"],
    "stg_part": ["source.tablewatch.raw.part"],
    "stg_orders": ["source.tablewatch.raw.orders"],
    "stg_lineitem": ["source.tablewatch.raw.lineitem"],
    "dim_customer": ["model.tablewatch.stg_customer"],
    "dim_supplier": ["model.tablewatch.stg_supplier"],
    "dim_part": ["model.tablewatch.stg_part"],
    "fact_orders": ["model.tablewatch.stg_orders", "model.tablewatch.dim_customer"],
    "fact_lineitem": ["model.tablewatch.stg_lineitem", "model.tablewatch.dim_part", "model.tablewatch.dim_supplier"],
    "snap_part": ["model.tablewatch.dim_part"],
    "snap_supplier": ["model.tablewatch.dim_supplier"],
}
# Staging models with their source table, columns and, for tables delivered as daily extracts, the key.
STAGING = {
    "stg_customer": ("src_customer", CUSTOMER_COLUMNS, None),
    "stg_supplier": ("supplier_extracts", SUPPLIER_COLUMNS, "s_suppkey"),
    "stg_part": ("part_extracts", PART_COLUMNS, "p_partkey"),
    "stg_orders": ("src_orders", ORDER_COLUMNS, None),
    "stg_lineitem": ("src_lineitem", LINEITEM_COLUMNS, None),
}
SNAPSHOTS = ["snap_part", "snap_supplier"]


def staging_sql(path: str, columns: list[tuple[str, str]], key: str | None = None) -> str:
    """A staging model as a query over the files at ``path``: all rows, or for daily extracts (with a ``key``) the distinct
    rows of the newest extract that holds the key, and those without a key."""
    source = f"parquet.`{path}`"
    renamed = ", ".join(f"{old} AS {new}" for old, new in columns)
    if key is None:
        return f"SELECT {renamed} FROM {source}"
    newest = f"SELECT {key} AS newest_key, max(extracted_at) AS newest_at FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}"
    return (f"SELECT DISTINCT {renamed} FROM {source} LEFT SEMI JOIN ({newest}) ON {key} = newest_key AND extracted_at = newest_at "
            f"UNION ALL SELECT DISTINCT {renamed} FROM {source} WHERE {key} IS NULL")


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publishes a staging model as a view. It stays a query over its source's path, which lists the files anew each time,
    so rows added to the source later show through."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return spark.table(name)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publishes a mart as a table, fully replacing the previous build at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def manifest_rows(spark: SparkSession, models: dict[str, DataFrame], generated_at=BUILD_AT) -> DataFrame:
    """Build manifest entries (one JSON node per model or snapshot, with its columns and
    dependencies) in the layout the lineage jobs read."""
    invocation = hashed_uuid(F.lit("build"), F.lit(str(generated_at)))
    rows = []
    for name, deps in MODEL_DEPENDENCIES.items():
        kind = "snapshot" if name in SNAPSHOTS else "model"
        node_id = f"{kind}.tablewatch.{name}"
        cols = {c: {"name": c} for c in models[name].columns} if name in models else {}
        node = {"name": name, "resource_type": kind, "schema": "snapshots" if kind == "snapshot" else
                ("staging" if name in STAGING else "marts"), "database": "warehouse", "columns": cols,
                "depends_on": {"nodes": deps}}
        rows.append((node_id, json.dumps(node)))
    df = spark.createDataFrame(rows, "node_id string, node_json string")
    return df.select(invocation.alias("invocation_id"), F.lit(generated_at).cast("timestamp_ntz").alias("generated_at"),
                     "node_id", "node_json")


def build_all(spark: SparkSession, data_dir: str, build_dir: str) -> dict[str, DataFrame]:
    """Publishes every model and snapshot of the build; returns the published DataFrames."""
    wh = Warehouse(spark, data_dir)
    out: dict[str, DataFrame] = {}
    for name, (source, columns, key) in STAGING.items():
        out[name] = publish_view(spark, name, staging_sql(table_path(data_dir, source), columns, key))
    out["dim_customer"] = publish_table(dimension(out["stg_customer"]), f"{build_dir}/dim_customer")
    out["dim_supplier"] = publish_table(dimension(out["stg_supplier"]), f"{build_dir}/dim_supplier")
    out["dim_part"] = publish_table(dimension(out["stg_part"]), f"{build_dir}/dim_part")
    out["fact_orders"] = publish_table(fact_orders_of(out["stg_orders"], out["dim_customer"]), f"{build_dir}/fact_orders")
    out["fact_lineitem"] = publish_table(fact_lineitem_of(out["stg_lineitem"], out["dim_part"], out["dim_supplier"]),
                                         f"{build_dir}/fact_lineitem")
    part_rows = loading._dimension_rows(wh.source("part_extracts"), loading.PART_COLUMNS)
    supplier_rows = loading._dimension_rows(wh.source("supplier_extracts"), loading.SUPPLIER_COLUMNS)
    out["snap_part"], out["snap_supplier"] = side_by_side(
        lambda: loading.fold_snapshots(spark, part_rows, "part_key", loading.PART_TRACKED, f"{build_dir}/snap_part"),
        lambda: loading.fold_snapshots(spark, supplier_rows, "supplier_key", loading.SUPPLIER_TRACKED, f"{build_dir}/snap_supplier"))
    manifest_rows(spark, out).write.mode("overwrite").parquet(f"{build_dir}/manifest_nodes")
    return out


def build_counts(models: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("model_name"), F.lit("snapshot" if name in SNAPSHOTS else "model").alias("resource_type"),
        "row_count") for name, df in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and publishes every model and snapshot; one row per model with its rows."""
    return build_counts(build_all(spark, data_dir, work_dir(spark, "build")))


def data_tests(marts: dict[str, DataFrame]) -> DataFrame:
    """The fifteen mart tests, one row each: test_name, model_name, column_name, failures
    and status. A table's unique and not-null tests on one column share one grouped
    aggregate."""
    rows = []

    def add(test, model, column, failures):
        rows.append(failures.select(F.lit(test).alias("test_name"), F.lit(model).alias("model_name"),
                                    F.lit(column).cast("string").alias("column_name"),
                                    F.col("failures").cast("bigint")))

    for model, column in [("dim_customer", "customer_key"), ("dim_supplier", "supplier_key"),
                          ("dim_part", "part_key"), ("fact_orders", "order_key")]:
        grouped = marts[model].groupBy(column).agg(F.count("*").alias("__n")).agg(
            F.count_if(F.col(column).isNotNull() & (F.col("__n") > 1)).alias("__dup"),
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("__n"))), F.lit(0)).alias("__nulls")).cache()
        add("unique", model, column, grouped.select(F.col("__dup").alias("failures")))
        add("not_null", model, column, grouped.select(F.col("__nulls").alias("failures")))
    for model, column in [("fact_orders", "customer_key"), ("fact_lineitem", "order_key")]:
        add("not_null", model, column, marts[model].agg(F.count_if(F.col(column).isNull()).alias("failures")))
    add("accepted_values", "dim_customer", "market_segment",
        checks.check_accepted_values(marts["dim_customer"], "market_segment", MARKET_SEGMENTS)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures")))
    add("relationships", "fact_orders", "customer_key",
        checks.check_relationships(marts["fact_orders"], "customer_key", marts["dim_customer"], "customer_key")
        .agg(F.count("*").alias("failures")))
    add("relationships", "fact_lineitem", "part_key",
        checks.check_relationships(marts["fact_lineitem"], "part_key", marts["dim_part"], "part_key")
        .agg(F.count("*").alias("failures")))
    add("no_negative_prices", "fact_lineitem", None,
        checks.failing_rows(marts["fact_lineitem"], negative_price_predicate()).agg(F.count("*").alias("failures")))
    add("orders_have_lineitems", "fact_orders", None,
        checks.rows_without_children(marts["fact_orders"], "order_key", marts["fact_lineitem"], "order_key")
        .agg(F.count("*").alias("failures")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the declared and singular data tests on the built marts."""
    wh = Warehouse(spark, data_dir)
    marts = {name: wh.model(name) for name in ["dim_customer", "dim_supplier", "dim_part", "fact_orders", "fact_lineitem"]}
    return data_tests(marts)


def _data_tests_sql() -> str:
    from tablewatch.plans.warehouse import DIM_CUSTOMER_SQL, DIM_PART_SQL, DIM_SUPPLIER_SQL, FACT_LINEITEM_SQL, FACT_ORDERS_SQL

    marts = {"dim_customer": DIM_CUSTOMER_SQL, "dim_supplier": DIM_SUPPLIER_SQL, "dim_part": DIM_PART_SQL,
             "fact_orders": FACT_ORDERS_SQL, "fact_lineitem": FACT_LINEITEM_SQL}
    parts = []
    for model, col in [("dim_customer", "customer_key"), ("dim_supplier", "supplier_key"), ("dim_part", "part_key"),
                       ("fact_orders", "order_key")]:
        parts.append(f"select 'unique', '{model}', '{col}', (select count(*) from (select {col} from ({marts[model]}) "
                     f"where {col} is not null group by {col} having count(*) > 1))")
        parts.append(f"select 'not_null', '{model}', '{col}', (select count(*) from ({marts[model]}) where {col} is null)")
    for model, col in [("fact_orders", "customer_key"), ("fact_lineitem", "order_key")]:
        parts.append(f"select 'not_null', '{model}', '{col}', (select count(*) from ({marts[model]}) where {col} is null)")
    accepted = ", ".join(f"'{v}'" for v in MARKET_SEGMENTS)
    parts.append(f"select 'accepted_values', 'dim_customer', 'market_segment', (select count(*) from ({DIM_CUSTOMER_SQL}) "
                 f"where market_segment is not null and market_segment not in ({accepted}))")
    parts.append(f"select 'relationships', 'fact_orders', 'customer_key', (select count(*) from ({FACT_ORDERS_SQL}) f "
                 f"where f.customer_key is not null and f.customer_key not in "
                 f"(select customer_key from ({DIM_CUSTOMER_SQL}) where customer_key is not null))")
    parts.append(f"select 'relationships', 'fact_lineitem', 'part_key', (select count(*) from ({FACT_LINEITEM_SQL}) f "
                 f"where f.part_key is not null and f.part_key not in "
                 f"(select part_key from ({DIM_PART_SQL}) where part_key is not null))")
    parts.append(f"select 'no_negative_prices', 'fact_lineitem', null, (select count(*) from ({FACT_LINEITEM_SQL}) "
                 f"where extended_price < 0 or discount < 0 or tax < 0)")
    parts.append(f"select 'orders_have_lineitems', 'fact_orders', null, (select count(*) from ({FACT_ORDERS_SQL}) o "
                 f"where not exists (select 1 from ({FACT_LINEITEM_SQL}) l where l.order_key = o.order_key))")
    body = " union all ".join(parts)
    return (f"select t as test_name, m as model_name, c as column_name, n as failures, "
            f"case when n = 0 then 'pass' else 'fail' end as status from ({body}) x(t, m, c, n)")


# Reference SQL (DuckDB) for the fifteen mart tests, over the model SQL.
RUN_DATA_TESTS_SQL = _data_tests_sql()
