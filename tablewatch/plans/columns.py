"""Column-level load steps on their own: renaming to raw names, audit stamps and additive
schema evolution, plus the raw-table load audit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.operators.columns import RequiredColumn, audit_columns as stamp, evolve_schema as evolve, map_columns as rename
from tablewatch.plans.loading import RAW_NAMES, SOURCE_LABEL
from tablewatch.sources.tables import read_table

STAMP_AT = datetime(2026, 12, 1, 0, 0, 0)


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer extract under raw warehouse column names."""
    return rename(read_table(spark, data_dir, "src_customer"), RAW_NAMES["customer"])


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order extract stamped with one load time and one source label."""
    return stamp(read_table(spark, data_dir, "src_orders"), F.lit(STAMP_AT).cast("timestamp_ntz"), SOURCE_LABEL)


ORDER_AUDIT = [RequiredColumn("_loaded_at", "timestamp_ntz"), RequiredColumn("_source", "string", SOURCE_LABEL)]


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order extract with the audit columns added when missing."""
    return evolve(read_table(spark, data_dir, "src_orders"), ORDER_AUDIT)


def load_audit_of(raw: DataFrame, source_col: str = "_source", key: str = "o_orderkey") -> DataFrame:
    """Rows, NULL-key rows and first / last load time per source label."""
    return raw.groupBy(source_col).agg(
        F.count("*").alias("rows"), F.count_if(F.col(key).isNull()).alias("null_key_rows"),
        F.min("_loaded_at").alias("first_loaded_at"), F.max("_loaded_at").alias("last_loaded_at"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and newest load time of the raw order table per source label."""
    return load_audit_of(read_table(spark, data_dir, "raw_orders"))


# Reference SQL (DuckDB) for the column jobs.
MAP_COLUMNS_SQL = """
select c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal as c_accountbalance,
  c_mktsegment as c_marketsegment, c_comment from src_customer
"""
AUDIT_COLUMNS_SQL = """
select *, timestamp '2026-12-01 00:00:00' as _loaded_at, 'postgres' as _source from src_orders
"""
EVOLVE_SCHEMA_SQL = """
select *, null::timestamp as _loaded_at, 'postgres' as _source from src_orders
"""
LOAD_AUDIT_SQL = """
select _source, count(*) as rows, count(*) filter (where o_orderkey is null) as null_key_rows,
  min(_loaded_at) as first_loaded_at, max(_loaded_at) as last_loaded_at
from raw_orders group by _source
"""
