"""The warehouse's star schema: staging views, dimensions and facts over the source extracts.

Staging renames source columns to model names without filtering or casting. Dimensions drop
the free-text comment and are rebuilt in full with no deduplication. Facts are inner
equi-joins to dimension keys, so orphans vanish and a repeated dimension key multiplies fact
rows, exactly as the model SQL does; the data tests report both effects.

Joins are left to Catalyst and AQE: a dimension is broadcast only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold``, otherwise both sides shuffle on the key and
AQE splits skewed key partitions (one customer or supplier can carry a large share of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.operators.columns import rename_select
from tablewatch.sources.tables import read_table

# Source column -> model column, in model order, for each staging model.
CUSTOMER_COLUMNS = [
    ("c_custkey", "customer_key"), ("c_name", "customer_name"), ("c_address", "address"),
    ("c_nationkey", "nation_key"), ("c_phone", "phone"), ("c_acctbal", "account_balance"),
    ("c_mktsegment", "market_segment"), ("c_comment", "comment"),
]
SUPPLIER_COLUMNS = [
    ("s_suppkey", "supplier_key"), ("s_name", "supplier_name"), ("s_address", "address"),
    ("s_nationkey", "nation_key"), ("s_phone", "phone"), ("s_acctbal", "account_balance"),
    ("s_comment", "comment"),
]
PART_COLUMNS = [
    ("p_partkey", "part_key"), ("p_name", "part_name"), ("p_mfgr", "manufacturer"), ("p_brand", "brand"),
    ("p_type", "part_type"), ("p_size", "part_size"), ("p_container", "container"),
    ("p_retailprice", "retail_price"), ("p_comment", "comment"),
]
ORDER_COLUMNS = [
    ("o_orderkey", "order_key"), ("o_custkey", "customer_key"), ("o_orderstatus", "order_status"),
    ("o_totalprice", "total_price"), ("o_orderdate", "order_date"), ("o_orderpriority", "order_priority"),
    ("o_clerk", "clerk"), ("o_shippriority", "ship_priority"), ("o_comment", "comment"),
]
LINEITEM_COLUMNS = [
    ("l_orderkey", "order_key"), ("l_partkey", "part_key"), ("l_suppkey", "supplier_key"),
    ("l_linenumber", "line_number"), ("l_quantity", "quantity"), ("l_extendedprice", "extended_price"),
    ("l_discount", "discount"), ("l_tax", "tax"), ("l_returnflag", "return_flag"),
    ("l_linestatus", "line_status"), ("l_shipdate", "ship_date"), ("l_commitdate", "commit_date"),
    ("l_receiptdate", "receipt_date"), ("l_shipinstruct", "ship_instruct"), ("l_shipmode", "ship_mode"),
    ("l_comment", "comment"),
]
FACT_ORDER_COLUMNS = ["order_key", "customer_key", "order_status", "total_price", "order_date",
                      "order_priority", "ship_priority"]
FACT_LINEITEM_COLUMNS = ["order_key", "part_key", "supplier_key", "line_number", "quantity",
                         "extended_price", "discount", "tax", "return_flag", "line_status", "ship_date",
                         "commit_date", "receipt_date", "ship_mode"]

# Each model and the key its quality profile treats as primary (line items: the order key alone).
MODEL_KEYS = {
    "stg_customer": "customer_key", "dim_customer": "customer_key",
    "stg_supplier": "supplier_key", "dim_supplier": "supplier_key",
    "stg_part": "part_key", "dim_part": "part_key",
    "stg_orders": "order_key", "fact_orders": "order_key",
    "stg_lineitem": "order_key", "fact_lineitem": "order_key",
}
MODEL_NAMES = list(MODEL_KEYS)


def current_rows(extracts: DataFrame, key: str, extracted_at: str = "extracted_at") -> DataFrame:
    """The current state of a table delivered as a series of extracts: for each non-null key,
    the distinct rows of the newest extract that holds the key (differing rows there are all
    kept); rows with a null key, each distinct row once. ``extracted_at`` is dropped.

    Exact copies are dropped first by a partial aggregate, so a row repeated millions of
    times costs one row per partition in the shuffle. The newest extract per key is a
    grouped ``max`` merged map-side, joined back on (key, time); a key with many distinct
    rows is split by AQE's skew join rather than gathered into one task."""
    cols = [c for c in extracts.columns if c != extracted_at]
    distinct = extracts.distinct()
    keyed = distinct.where(F.col(key).isNotNull())
    newest = keyed.groupBy(key).agg(F.max(extracted_at).alias(extracted_at))
    current = keyed.join(newest, [key, extracted_at], "left_semi").select(*cols).distinct()
    null_keys = distinct.where(F.col(key).isNull()).select(*cols).distinct()
    return current.unionByName(null_keys)


def stage_customers(src_customer: DataFrame) -> DataFrame:
    return rename_select(src_customer, CUSTOMER_COLUMNS)


def stage_orders(src_orders: DataFrame) -> DataFrame:
    return rename_select(src_orders, ORDER_COLUMNS)


def stage_lineitems(src_lineitem: DataFrame) -> DataFrame:
    return rename_select(src_lineitem, LINEITEM_COLUMNS)


def stage_parts(part_extracts: DataFrame) -> DataFrame:
    return rename_select(current_rows(part_extracts, "p_partkey"), PART_COLUMNS)


def stage_suppliers(supplier_extracts: DataFrame) -> DataFrame:
    return rename_select(current_rows(supplier_extracts, "s_suppkey"), SUPPLIER_COLUMNS)


def dimension(staged: DataFrame) -> DataFrame:
    """A dimension is its staging model without the comment, rows unchanged."""
    return staged.drop("comment")


def fact_orders_of(stg_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return (stg_orders.join(dim_customer.select("customer_key"), "customer_key", "inner")
            .select(*FACT_ORDER_COLUMNS))


def fact_lineitem_of(stg_lineitem: DataFrame, dim_part: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    return (stg_lineitem
            .join(dim_part.select("part_key"), "part_key", "inner")
            .join(dim_supplier.select("supplier_key"), "supplier_key", "inner")
            .select(*FACT_LINEITEM_COLUMNS))


class Warehouse:
    """Lazy model definitions over one folder of source tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stg_customer(self) -> DataFrame:
        return stage_customers(self.source("src_customer"))

    def stg_orders(self) -> DataFrame:
        return stage_orders(self.source("src_orders"))

    def stg_lineitem(self) -> DataFrame:
        return stage_lineitems(self.source("src_lineitem"))

    def stg_part(self) -> DataFrame:
        return stage_parts(self.source("part_extracts"))

    def stg_supplier(self) -> DataFrame:
        return stage_suppliers(self.source("supplier_extracts"))

    def dim_customer(self) -> DataFrame:
        return dimension(self.stg_customer())

    def dim_part(self) -> DataFrame:
        return dimension(self.stg_part())

    def dim_supplier(self) -> DataFrame:
        return dimension(self.stg_supplier())

    def fact_orders(self) -> DataFrame:
        return fact_orders_of(self.stg_orders(), self.dim_customer())

    def fact_lineitem(self) -> DataFrame:
        return fact_lineitem_of(self.stg_lineitem(), self.dim_part(), self.dim_supplier())

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)()


def stg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of customers under model names."""
    return Warehouse(spark, data_dir).stg_customer()


def stg_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the current suppliers (newest extract per key)."""
    return Warehouse(spark, data_dir).stg_supplier()


def stg_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the current parts (newest extract per key)."""
    return Warehouse(spark, data_dir).stg_part()


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of orders under model names."""
    return Warehouse(spark, data_dir).stg_orders()


def stg_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of order lines; dates stay as exported text."""
    return Warehouse(spark, data_dir).stg_lineitem()


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: staged customers without the comment."""
    return Warehouse(spark, data_dir).dim_customer()


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier dimension: current staged suppliers without the comment."""
    return Warehouse(spark, data_dir).dim_supplier()


def dim_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part dimension: current staged parts without the comment."""
    return Warehouse(spark, data_dir).dim_part()


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact: staged orders whose customer is in the customer dimension."""
    return Warehouse(spark, data_dir).fact_orders()


def fact_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line fact: staged lines whose part and supplier are both in their dimensions."""
    return Warehouse(spark, data_dir).fact_lineitem()


# Reference SQL (DuckDB, tables as views under their names) for the models above.
STG_CUSTOMER_SQL = """
select c_custkey as customer_key, c_name as customer_name, c_address as address, c_nationkey as nation_key,
       c_phone as phone, c_acctbal as account_balance, c_mktsegment as market_segment, c_comment as comment
from src_customer
"""
STG_ORDERS_SQL = """
select o_orderkey as order_key, o_custkey as customer_key, o_orderstatus as order_status, o_totalprice as total_price,
       o_orderdate as order_date, o_orderpriority as order_priority, o_clerk as clerk, o_shippriority as ship_priority,
       o_comment as comment
from src_orders
"""
STG_LINEITEM_SQL = """
select l_orderkey as order_key, l_partkey as part_key, l_suppkey as supplier_key, l_linenumber as line_number,
       l_quantity as quantity, l_extendedprice as extended_price, l_discount as discount, l_tax as tax,
       l_returnflag as return_flag, l_linestatus as line_status, l_shipdate as ship_date, l_commitdate as commit_date,
       l_receiptdate as receipt_date, l_shipinstruct as ship_instruct, l_shipmode as ship_mode, l_comment as comment
from src_lineitem
"""
STG_PART_SQL = """
with keyed as (
  select *, max(extracted_at) over (partition by p_partkey) as newest from part_extracts where p_partkey is not null
), cur as (
  select distinct p_partkey, p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment
  from keyed where extracted_at = newest
  union all
  select distinct p_partkey, p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment
  from part_extracts where p_partkey is null
)
select p_partkey as part_key, p_name as part_name, p_mfgr as manufacturer, p_brand as brand, p_type as part_type,
       p_size as part_size, p_container as container, p_retailprice as retail_price, p_comment as comment
from cur
"""
STG_SUPPLIER_SQL = """
with keyed as (
  select *, max(extracted_at) over (partition by s_suppkey) as newest from supplier_extracts where s_suppkey is not null
), cur as (
  select distinct s_suppkey, s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment
  from keyed where extracted_at = newest
  union all
  select distinct s_suppkey, s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment
  from supplier_extracts where s_suppkey is null
)
select s_suppkey as supplier_key, s_name as supplier_name, s_address as address, s_nationkey as nation_key,
       s_phone as phone, s_acctbal as account_balance, s_comment as comment
from cur
"""
DIM_CUSTOMER_SQL = f"select * exclude (comment) from ({STG_CUSTOMER_SQL})"
DIM_PART_SQL = f"select * exclude (comment) from ({STG_PART_SQL})"
DIM_SUPPLIER_SQL = f"select * exclude (comment) from ({STG_SUPPLIER_SQL})"
FACT_ORDERS_SQL = f"""
select o.order_key, o.customer_key, o.order_status, o.total_price, o.order_date, o.order_priority, o.ship_priority
from ({STG_ORDERS_SQL}) o join ({DIM_CUSTOMER_SQL}) c on o.customer_key = c.customer_key
"""
FACT_LINEITEM_SQL = f"""
select l.order_key, l.part_key, l.supplier_key, l.line_number, l.quantity, l.extended_price, l.discount, l.tax,
       l.return_flag, l.line_status, l.ship_date, l.commit_date, l.receipt_date, l.ship_mode
from ({STG_LINEITEM_SQL}) l
join ({DIM_PART_SQL}) p on l.part_key = p.part_key
join ({DIM_SUPPLIER_SQL}) s on l.supplier_key = s.supplier_key
"""
