"""Source validation and the data tests of the built marts.

The source suite runs every check without stopping at the first failure and reports one row
per check; the mart tests are the declared unique / not-null / accepted-values /
relationship tests plus the two singular tests. Checks over the same table are fused into
one aggregate so each table is scanned once per suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.operators import checks
from tablewatch.operators.profile import column_null_profile as profile_columns, table_profile as profile_table
from tablewatch.plans.warehouse import FACT_LINEITEM_SQL, FACT_ORDERS_SQL, Warehouse, current_rows
from tablewatch.session import work_dir
from tablewatch.sources.tables import read_table

# The five accepted market segments, compared exactly.
MARKET_SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "MACHINERY", "HOUSEHOLD"]

# Money and quantity columns that must not be negative, per source table.
NONNEGATIVE_COLUMNS = {
    "src_customer": ["c_acctbal"],
    "src_orders": ["o_totalprice"],
    "src_lineitem": ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
}

# Required source columns, per source table.
REQUIRED_COLUMNS = {
    "src_orders": ["o_orderkey", "o_custkey"],
    "src_lineitem": ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"],
}

TABLE_KEYS = {"src_customer": ["c_custkey"], "src_orders": ["o_orderkey"], "src_lineitem": ["l_orderkey", "l_linenumber"]}
PROFILE_KEYS = {"src_customer": "c_custkey", "src_orders": "o_orderkey", "src_lineitem": "l_orderkey"}


def _src(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of each required source column, and whether it is zero."""
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        parts.append(checks.null_counts(_src(spark, data_dir, table), cols)
                     .select(F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_count") == 0)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null line key (order key, line number) held by two or more rows."""
    return checks.check_unique(_src(spark, data_dir, "src_lineitem"), ["l_orderkey", "l_linenumber"])


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per table key, composite keys allowed, NULLs equal."""
    out = None
    for table, keys in TABLE_KEYS.items():
        part = checks.duplicate_key_count(_src(spark, data_dir, table), keys).select(
            F.lit(table).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
            "row_count", "surplus_rows", "duplicated_keys")
        out = part if out is None else out.unionByName(part)
    return out


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market segments outside the accepted list, with their row counts."""
    return checks.check_accepted_values(_src(spark, data_dir, "src_customer"), "c_mktsegment", MARKET_SEGMENTS)


def _part_keys(spark, data_dir):
    return _src(spark, data_dir, "part_extracts").select("p_partkey")


def _supplier_keys(spark, data_dir):
    return _src(spark, data_dir, "supplier_extracts").select("s_suppkey")


def missing_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign key, distinct child values without a parent and the ten smallest."""
    orders = _src(spark, data_dir, "src_orders")
    lines = _src(spark, data_dir, "src_lineitem")
    relations = [
        (orders, "o_custkey", _src(spark, data_dir, "src_customer"), "c_custkey",
         "src_orders.o_custkey -> src_customer.c_custkey"),
        (lines, "l_orderkey", orders, "o_orderkey", "src_lineitem.l_orderkey -> src_orders.o_orderkey"),
        (lines, "l_partkey", _part_keys(spark, data_dir), "p_partkey", "src_lineitem.l_partkey -> part_extracts.p_partkey"),
        (lines, "l_suppkey", _supplier_keys(spark, data_dir), "s_suppkey",
         "src_lineitem.l_suppkey -> supplier_extracts.s_suppkey"),
    ]
    out = None
    for child, ccol, parent, pcol, label in relations:
        part = checks.missing_foreign_keys(child, ccol, parent, pcol, label)
        out = part if out is None else out.unionByName(part)
    return out


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row whose non-null customer key has no customer."""
    return checks.check_relationships(_src(spark, data_dir, "src_orders"), "o_custkey",
                                      _src(spark, data_dir, "src_customer"), "c_custkey")


def check_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of values below zero in each money or quantity column."""
    out = None
    for table, cols in NONNEGATIVE_COLUMNS.items():
        part = checks.negative_counts(_src(spark, data_dir, table), cols).select(
            F.lit(table).alias("table_name"), "column_name", F.col("negative_count").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def negative_price_predicate():
    return (F.col("extended_price") < 0) | (F.col("discount") < 0) | (F.col("tax") < 0)


def negative_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-fact rows with a negative extended price, discount or tax."""
    return checks.failing_rows(Warehouse(spark, data_dir).fact_lineitem(), negative_price_predicate())


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines received before they were shipped, and lines with an unparseable date."""
    return checks.date_order_counts(_src(spark, data_dir, "src_lineitem"), "l_shipdate", "l_receiptdate")


def childless_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-fact rows whose order key has no line-fact row."""
    wh = Warehouse(spark, data_dir)
    return checks.rows_without_children(wh.fact_orders(), "order_key", wh.fact_lineitem(), "order_key").select("order_key")


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the sources against inclusive bounds; line items must number between
    one and seven per distinct order key."""
    orders = _src(spark, data_dir, "src_orders")
    counts = None
    for table in ["src_customer", "src_orders", "src_lineitem"]:
        part = _src(spark, data_dir, table).agg(F.count("*").alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    k = orders.agg(F.count_distinct("o_orderkey").alias("__k"))
    keyed = counts.unionByName(k.select(F.lit("__k").alias("table_name"), F.col("__k").alias("row_count")))
    wide = keyed.agg(*[F.max(F.when(F.col("table_name") == t, F.col("row_count"))).alias(t)
                       for t in ["src_customer", "src_orders", "src_lineitem", "__k"]])
    long = wide.select(F.inline(F.array(
        F.struct(F.lit("src_customer").alias("table_name"), F.col("src_customer").alias("row_count"),
                 F.lit(1).cast("bigint").alias("low"), F.lit(None).cast("bigint").alias("high")),
        F.struct(F.lit("src_orders").alias("table_name"), F.col("src_orders").alias("row_count"),
                 F.lit(1).cast("bigint").alias("low"), F.lit(None).cast("bigint").alias("high")),
        F.struct(F.lit("src_lineitem").alias("table_name"), F.col("src_lineitem").alias("row_count"),
                 F.col("__k").cast("bigint").alias("low"), (F.col("__k") * 7).cast("bigint").alias("high")),
    )))
    return long.withColumn("passed", F.coalesce(
        (F.col("low") <= F.col("row_count")) & (F.col("high").isNull() | (F.col("row_count") <= F.col("high"))),
        F.lit(False))).select("table_name", F.col("row_count").cast("bigint"), "low", "high", "passed")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and null count and rate of every line-item column, from one pass."""
    return profile_columns(_src(spark, data_dir, "src_lineitem"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table: key null count and rate and the worst non-key column."""
    out = None
    for table, key in PROFILE_KEYS.items():
        part = profile_table(_src(spark, data_dir, table), key).select(F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def approx_column_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                              exact_below: int = 1000) -> DataFrame:
    """Approximate distinct non-null values of every line-item column, and exact null counts.

    Values are read once in long form (column, value as text) and one HyperLogLog++ sketch
    per column (relative standard deviation ``rsd``) is merged map-side, so the shuffle
    carries one sketch per column and partition. Columns whose estimate is under
    ``exact_below`` are then counted exactly: a distinct over (column, value) of those
    columns only, whose partial aggregate keeps the shuffle to at most ``exact_below``
    values per column and partition."""
    lines = _src(spark, data_dir, "src_lineitem")
    cols = lines.columns
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in cols)
    long_values = lines.select(F.expr(f"stack({len(cols)}, {pairs}) as (column_name, value)"))
    sketches = long_values.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("exact_nulls")).cache()
    small = [r["column_name"] for r in sketches.where(F.col("approx_distinct") < exact_below).select("column_name").collect()]
    if not small:
        return sketches
    exact = (long_values.where(F.col("column_name").isin(small) & F.col("value").isNotNull()).distinct()
             .groupBy("column_name").agg(F.count("*").alias("__exact")))
    return (sketches.join(exact, "column_name", "left")
            .select("column_name",
                    F.when(F.col("column_name").isin(small), F.coalesce(F.col("__exact"), F.lit(0)))
                    .otherwise(F.col("approx_distinct")).cast("bigint").alias("approx_distinct"),
                    "exact_nulls"))


# ---------------------------------------------------------------- validation suite

def _current(spark, data_dir, table, key):
    return current_rows(_src(spark, data_dir, table), key)


def validation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check of the source suite (table_name, check_type, column_names,
    failures, passed). Each table's not-null, sign and date checks are one aggregate; the
    key check is one grouped count and each foreign key one distinct anti join."""
    customer = _src(spark, data_dir, "src_customer")
    orders = _src(spark, data_dir, "src_orders")
    lines = _src(spark, data_dir, "src_lineitem")
    parts = _current(spark, data_dir, "part_extracts", "p_partkey")
    suppliers = _current(spark, data_dir, "supplier_extracts", "s_suppkey")

    rows = []

    def add(table, kind, cols, failures):
        rows.append(failures.select(F.lit(table).alias("table_name"), F.lit(kind).alias("check_type"),
                                    F.lit(cols).alias("column_names"), F.col("failures").cast("bigint")))

    for table, df, keys in [("src_customer", customer, ["c_custkey"]), ("supplier_extracts", suppliers, ["s_suppkey"]),
                            ("part_extracts", parts, ["p_partkey"]), ("src_orders", orders, ["o_orderkey"]),
                            ("src_lineitem", lines, ["l_orderkey", "l_linenumber"])]:
        add(table, "unique", ", ".join(keys),
            checks.duplicate_key_count(df, keys).select(F.col("surplus_rows").alias("failures")))

    fused = [("src_customer", customer, ["c_custkey"], [], None),
             ("supplier_extracts", suppliers, ["s_suppkey"], [], None),
             ("part_extracts", parts, ["p_partkey"], [], None),
             ("src_orders", orders, ["o_orderkey", "o_custkey"], ["o_totalprice"], None),
             ("src_lineitem", lines, ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"],
              ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], ("l_shipdate", "l_receiptdate"))]
    for table, df, nn, neg, dates in fused:
        rows.append(checks.fused_table_checks(df, nn, neg, dates).select(F.lit(table).alias("table_name"), "*"))

    fks = [("src_orders", orders, "o_custkey", customer, "c_custkey"),
           ("src_lineitem", lines, "l_orderkey", orders, "o_orderkey"),
           ("src_lineitem", lines, "l_partkey", parts, "p_partkey"),
           ("src_lineitem", lines, "l_suppkey", suppliers, "s_suppkey")]
    for table, child, ccol, parent, pcol in fks:
        add(table, "foreign_key", ccol,
            checks.missing_parent_values(child, ccol, parent, pcol).agg(F.count("*").alias("failures")))

    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("failures") == 0)


def validation_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Runs the whole source suite and writes a JSON report (status PASSED only when every
    check passes, row counts per table, error count and one message per failed check).
    Returns the per-check rows; the report is written next to them in ``report_dir``."""
    results = validation_checks(spark, data_dir).cache()
    out_dir = report_dir or work_dir(spark, "validation-report")
    counts = None
    for table, df in [("src_customer", _src(spark, data_dir, "src_customer")),
                      ("supplier_extracts", _current(spark, data_dir, "supplier_extracts", "s_suppkey")),
                      ("part_extracts", _current(spark, data_dir, "part_extracts", "p_partkey")),
                      ("src_orders", _src(spark, data_dir, "src_orders")),
                      ("src_lineitem", _src(spark, data_dir, "src_lineitem"))]:
        part = df.agg(F.count("*").alias("rows")).select(F.lit(table).alias("table"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    failed = results.where(~F.col("passed"))
    messages = failed.select(F.format_string("%s %s(%s): %d failing", "table_name", "check_type", "column_names",
                                             "failures").alias("message"))
    report = (counts.agg(F.map_from_entries(F.collect_list(F.struct("table", "rows"))).alias("row_counts"))
              .unionByName(messages.agg(F.sort_array(F.collect_list("message")).alias("errors")), allowMissingColumns=True)
              .agg(F.first("row_counts", ignorenulls=True).alias("row_counts"),
                   F.first("errors", ignorenulls=True).alias("errors")))
    report = report.select(
        F.when(F.coalesce(F.size("errors"), F.lit(0)) <= 0, "PASSED").otherwise("FAILED").alias("status"),
        "row_counts", F.greatest(F.coalesce(F.size("errors"), F.lit(0)), F.lit(0)).alias("error_count"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"))
    report.coalesce(1).write.mode("overwrite").json(f"{out_dir}/report")
    return results


# Reference SQL (DuckDB, tables as views under their names) for the checks above.
YMD_SQL = "case when regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') then try_strptime(trim({c}), '%Y-%m-%d')::date end"
CHECK_NOT_NULL_SQL = """
select table_name, column_name, null_count, null_count = 0 as passed from (
  select 'src_orders' as table_name, 'o_orderkey' as column_name, count(*) filter (where o_orderkey is null) as null_count from src_orders
  union all select 'src_orders', 'o_custkey', count(*) filter (where o_custkey is null) from src_orders
  union all select 'src_lineitem', 'l_orderkey', count(*) filter (where l_orderkey is null) from src_lineitem
  union all select 'src_lineitem', 'l_partkey', count(*) filter (where l_partkey is null) from src_lineitem
  union all select 'src_lineitem', 'l_suppkey', count(*) filter (where l_suppkey is null) from src_lineitem
  union all select 'src_lineitem', 'l_linenumber', count(*) filter (where l_linenumber is null) from src_lineitem)
"""
CHECK_UNIQUE_SQL = """
select l_orderkey, l_linenumber, count(*) as occurrences from src_lineitem
where l_orderkey is not null and l_linenumber is not null group by all having count(*) > 1
"""
DUPLICATE_KEY_COUNT_SQL = """
with k as (
  select 'src_customer' as table_name, 'c_custkey' as key_columns, count(*) as n from src_customer group by c_custkey
  union all select 'src_orders', 'o_orderkey', count(*) from src_orders group by o_orderkey
  union all select 'src_lineitem', 'l_orderkey, l_linenumber', count(*) from src_lineitem group by l_orderkey, l_linenumber)
select table_name, key_columns, sum(n)::bigint as row_count, sum(n - 1)::bigint as surplus_rows,
       count(*) filter (where n > 1) as duplicated_keys
from k group by all
"""
CHECK_ACCEPTED_VALUES_SQL = """
select c_mktsegment as value, count(*) as rows from src_customer
where c_mktsegment is not null and c_mktsegment not in ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'MACHINERY', 'HOUSEHOLD')
group by all
"""
MISSING_FOREIGN_KEYS_SQL = """
with m as (
  select 'src_orders.o_custkey -> src_customer.c_custkey' as relation, v from
    (select distinct o_custkey as v from src_orders where o_custkey is not null
     except select c_custkey from src_customer)
  union all select 'src_lineitem.l_orderkey -> src_orders.o_orderkey', v from
    (select distinct l_orderkey as v from src_lineitem where l_orderkey is not null except select o_orderkey from src_orders)
  union all select 'src_lineitem.l_partkey -> part_extracts.p_partkey', v from
    (select distinct l_partkey as v from src_lineitem where l_partkey is not null except select p_partkey from part_extracts)
  union all select 'src_lineitem.l_suppkey -> supplier_extracts.s_suppkey', v from
    (select distinct l_suppkey as v from src_lineitem where l_suppkey is not null except select s_suppkey from supplier_extracts)
), r as (select * from (values ('src_orders.o_custkey -> src_customer.c_custkey'),
    ('src_lineitem.l_orderkey -> src_orders.o_orderkey'), ('src_lineitem.l_partkey -> part_extracts.p_partkey'),
    ('src_lineitem.l_suppkey -> supplier_extracts.s_suppkey')) t(relation))
select r.relation, count(m.v) as missing_count,
       coalesce(list_slice(list_sort(list(m.v) filter (where m.v is not null)), 1, 10), []::bigint[]) as samples
from r left join m using (relation) group by r.relation
"""
CHECK_RELATIONSHIPS_SQL = """
select * from src_orders o where o_custkey is not null and not exists (select 1 from src_customer c where c.c_custkey = o.o_custkey)
"""
CHECK_NONNEGATIVE_SQL = """
select 'src_customer' as table_name, 'c_acctbal' as column_name, count(*) filter (where c_acctbal < 0) as negative_count from src_customer
union all select 'src_orders', 'o_totalprice', count(*) filter (where o_totalprice < 0) from src_orders
union all select 'src_lineitem', 'l_quantity', count(*) filter (where l_quantity < 0) from src_lineitem
union all select 'src_lineitem', 'l_extendedprice', count(*) filter (where l_extendedprice < 0) from src_lineitem
union all select 'src_lineitem', 'l_discount', count(*) filter (where l_discount < 0) from src_lineitem
union all select 'src_lineitem', 'l_tax', count(*) filter (where l_tax < 0) from src_lineitem
"""
CHECK_DATE_ORDER_SQL = f"""
select count(*) as lines,
  count(*) filter (where {YMD_SQL.format(c='l_receiptdate')} < {YMD_SQL.format(c='l_shipdate')}) as early_receipts,
  count(*) filter (where (l_shipdate is not null and {YMD_SQL.format(c='l_shipdate')} is null)
                      or (l_receiptdate is not null and {YMD_SQL.format(c='l_receiptdate')} is null)) as unparsed
from src_lineitem
"""
CHECK_ROW_COUNTS_SQL = """
with k as (select count(distinct o_orderkey) as k from src_orders)
select 'src_customer' as table_name, (select count(*) from src_customer) as row_count, 1::bigint as low, null::bigint as high
union all select 'src_orders', (select count(*) from src_orders), 1, null
union all select 'src_lineitem', (select count(*) from src_lineitem), (select k from k), (select 7 * k from k)
"""
CHECK_ROW_COUNTS_SQL = f"""select table_name, row_count, low, high,
  coalesce(low <= row_count and (high is null or row_count <= high), false) as passed from ({CHECK_ROW_COUNTS_SQL})"""
NEGATIVE_PRICE_ROWS_SQL = f"""select * from ({FACT_LINEITEM_SQL}) where extended_price < 0 or discount < 0 or tax < 0"""
CHILDLESS_ORDERS_SQL = f"""
select o.order_key from ({FACT_ORDERS_SQL}) o
where not exists (select 1 from ({FACT_LINEITEM_SQL}) l where l.order_key = o.order_key)
"""

# Source columns, in order, of the profiled tables (for the profile SQL below).
PROFILED_COLUMNS = {
    "src_customer": ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment",
                     "c_comment"],
    "src_orders": ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority",
                   "o_clerk", "o_shippriority", "o_comment"],
    "src_lineitem": ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
                     "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate",
                     "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment"],
}


def _null_profile_sql(table: str) -> str:
    parts = [f"select {i + 1} as ordinal, '{c}' as column_name, count(*) as row_count, "
             f"count(*) filter (where {c} is null) as null_count from {table}"
             for i, c in enumerate(PROFILED_COLUMNS[table])]
    body = " union all ".join(parts)
    return (f"select ordinal, column_name, row_count, null_count, "
            f"case when row_count = 0 then 0.0 else null_count::double / row_count end as null_rate from ({body})")


COLUMN_NULL_PROFILE_SQL = _null_profile_sql("src_lineitem")
TABLE_PROFILE_SQL = " union all ".join(
    f"""select * from (select '{t}' as table_name, max(row_count) as row_count,
      max(null_count) filter (where column_name = '{k}') as null_pk_count,
      max(null_rate) filter (where column_name = '{k}') as null_pk_rate,
      arg_max(column_name, null_rate * 1e6 - ordinal) filter (where column_name <> '{k}') as max_null_column,
      coalesce(max(null_rate) filter (where column_name <> '{k}'), 0.0) as max_null_rate
      from ({_null_profile_sql(t)}))"""
    for t, k in PROFILE_KEYS.items())

def _unique_sql(table: str, source: str, cols: str) -> str:
    return (f"select '{table}' as table_name, 'unique' as check_type, '{cols}' as column_names, "
            f"(select count(*) from {source}) - (select count(*) from (select distinct {cols} from {source})) as failures")


def _current_sql(extracts: str, key: str, cols: str) -> str:
    return f"""(select distinct {cols} from (select *, max(extracted_at) over (partition by {key}) as newest
      from {extracts} where {key} is not null) where extracted_at = newest
      union all select distinct {cols} from {extracts} where {key} is null)"""


_PART_COLS = "p_partkey, p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment"
_SUPPLIER_COLS = "s_suppkey, s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment"
_PARTS = _current_sql("part_extracts", "p_partkey", _PART_COLS)
_SUPPLIERS = _current_sql("supplier_extracts", "s_suppkey", _SUPPLIER_COLS)


def _nn_sql(table: str, source: str, col: str) -> str:
    return (f"select '{table}', 'not_null', '{col}', (select count(*) from {source} where {col} is null)")


def _fk_sql(table: str, child: str, ccol: str, parent: str, pcol: str) -> str:
    return (f"select '{table}', 'foreign_key', '{ccol}', (select count(*) from (select distinct {ccol} from {child} "
            f"where {ccol} is not null except select {pcol} from {parent}))")


def _neg_sql(table: str, col: str) -> str:
    return f"select '{table}', 'nonnegative', '{col}', (select count(*) from {table} where {col} < 0)"


VALIDATION_CHECKS_SQL = "select *, failures = 0 as passed from (" + " union all ".join([
    _unique_sql("src_customer", "src_customer", "c_custkey"),
    _unique_sql("supplier_extracts", _SUPPLIERS, "s_suppkey"),
    _unique_sql("part_extracts", _PARTS, "p_partkey"),
    _unique_sql("src_orders", "src_orders", "o_orderkey"),
    _unique_sql("src_lineitem", "src_lineitem", "l_orderkey, l_linenumber"),
    _nn_sql("src_customer", "src_customer", "c_custkey"),
    _nn_sql("supplier_extracts", _SUPPLIERS, "s_suppkey"),
    _nn_sql("part_extracts", _PARTS, "p_partkey"),
    _nn_sql("src_orders", "src_orders", "o_orderkey"),
    _nn_sql("src_orders", "src_orders", "o_custkey"),
    *[_nn_sql("src_lineitem", "src_lineitem", c) for c in ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"]],
    _fk_sql("src_orders", "src_orders", "o_custkey", "src_customer", "c_custkey"),
    _fk_sql("src_lineitem", "src_lineitem", "l_orderkey", "src_orders", "o_orderkey"),
    _fk_sql("src_lineitem", "src_lineitem", "l_partkey", _PARTS, "p_partkey"),
    _fk_sql("src_lineitem", "src_lineitem", "l_suppkey", _SUPPLIERS, "s_suppkey"),
    _neg_sql("src_orders", "o_totalprice"),
    *[_neg_sql("src_lineitem", c) for c in ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]],
    "select 'src_lineitem', 'date_order', 'l_shipdate, l_receiptdate', (select count(*) from src_lineitem where "
    + YMD_SQL.format(c="l_receiptdate") + " < " + YMD_SQL.format(c="l_shipdate") + ")",
]) + ")"
