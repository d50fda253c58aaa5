"""Data checks: keys, nulls, accepted values, foreign keys, signs, date order, row counts.

Every check is an aggregate or an anti join that Spark runs distributed: counts come from
partial aggregates merged after the shuffle, failing rows from filters and ``left_anti``
joins. Several checks over one table share one ``agg`` so the table is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tablewatch.functions.dates import parse_ymd, ymd_present_unparsed


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, surplus rows (rows minus distinct key tuples, NULL equal to NULL) and
    the number of key tuples occurring more than once.

    Grouping by the key is a partial aggregate, so the shuffle carries one row per key per
    partition; a hot key costs one row, not its whole group."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.count_if(F.col("__n") > 1).cast("bigint").alias("duplicated_keys"),
    )


def check_unique(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """Every key tuple with no NULL part held by two or more rows, with its row count."""
    present = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return (present.groupBy(*keys).agg(F.count("*").alias(count_col))
            .where(F.col(count_col) > 1))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form (column_name, null_count) from one aggregate over the table."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)"))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Each distinct non-null value outside ``accepted`` (compared exactly) with its rows."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(F.col(column).alias("value")).agg(F.count("*").alias(count_col)))


def missing_parent_values(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-null child values with no equal parent value (one column ``value``)."""
    values = child.where(F.col(child_col).isNotNull()).select(F.col(child_col).alias("value")).distinct()
    parents = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("value")).distinct()
    return values.join(parents, "value", "left_anti")


def missing_foreign_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                         relation: str, samples: int = 10) -> DataFrame:
    """One row: the relation label, the number of distinct orphan values and the smallest
    ``samples`` of them. The sample is a bounded top-k merged across partitions."""
    missing = missing_parent_values(child, child_col, parent, parent_col)
    counted = missing.agg(F.count("*").alias("missing_count")).select(
        "missing_count", F.lit(None).cast(f"array<{missing.schema['value'].dataType.simpleString()}>").alias("samples"))
    top = (missing.orderBy("value").limit(samples).agg(F.sort_array(F.collect_list("value")).alias("samples"))
           .select(F.lit(None).cast("bigint").alias("missing_count"), "samples"))
    return (counted.unionByName(top)
            .agg(F.max("missing_count").alias("missing_count"), F.first("samples", ignorenulls=True).alias("samples"))
            .select(F.lit(relation).alias("relation"), F.col("missing_count").cast("bigint"),
                    F.coalesce(F.col("samples").cast("array<bigint>"), F.array().cast("array<bigint>")).alias("samples")))


def check_relationships(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Every child row whose non-null key equals no parent key; NULL keys pass."""
    parents = parent.select(F.col(parent_col).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    return (child.where(F.col(child_col).isNotNull())
            .join(parents, F.col(child_col) == F.col("__parent"), "left_anti"))


def negative_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form (column_name, negative_count) of values below zero; zero and NULL pass."""
    wide = df.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, negative_count)"))


def failing_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true; a NULL predicate passes."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def date_order_counts(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """One row: all rows, rows where both dates parse and ``later`` is strictly before
    ``earlier``, and rows where at least one of the two is present but does not parse."""
    a, b = parse_ymd(earlier), parse_ymd(later)
    return df.agg(
        F.count("*").alias("lines"),
        F.count_if(b < a).alias("early_receipts"),
        F.count_if(ymd_present_unparsed(earlier) | ymd_present_unparsed(later)).alias("unparsed"),
    )


def rows_without_children(parent: DataFrame, parent_col: str, child: DataFrame, child_col: str) -> DataFrame:
    """Parent rows whose key equals no child key; a NULL key never matches, so it is kept."""
    children = child.select(F.col(child_col).alias("__child")).where(F.col("__child").isNotNull()).distinct()
    return parent.join(children, F.col(parent_col) == F.col("__child"), "left_anti")


def row_count_bounds(counts: DataFrame, bounds: Mapping[str, tuple[Column, Column | None]]) -> DataFrame:
    """``counts`` has (table_name, row_count); ``bounds`` maps table names to (low, high)
    column expressions, high None for unbounded. Adds low, high and passed (inclusive)."""
    low = F.lit(None).cast("bigint")
    high = F.lit(None).cast("bigint")
    for name, (lo, hi) in bounds.items():
        low = F.when(F.col("table_name") == name, lo.cast("bigint")).otherwise(low)
        high = F.when(F.col("table_name") == name, (hi if hi is not None else F.lit(None)).cast("bigint")).otherwise(high)
    out = counts.withColumns({"low": low, "high": high})
    return out.withColumn("passed", F.coalesce(
        (F.col("low") <= F.col("row_count")) & (F.col("high").isNull() | (F.col("row_count") <= F.col("high"))),
        F.lit(False)))


def fused_table_checks(df: DataFrame, not_null: Sequence[str] = (), nonnegative: Sequence[str] = (),
                       date_order: tuple[str, str] | None = None) -> DataFrame:
    """Null, sign and date-order failures of one table from a single aggregate, in long form
    (check_type, column_names, failures)."""
    entries = []
    aggs = []
    for i, c in enumerate(not_null):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__nn{i}"))
        entries.append(("not_null", c, f"__nn{i}"))
    for i, c in enumerate(nonnegative):
        aggs.append(F.count_if(F.col(c) < 0).alias(f"__neg{i}"))
        entries.append(("nonnegative", c, f"__neg{i}"))
    if date_order is not None:
        earlier, later = date_order
        aggs.append(F.count_if(parse_ymd(later) < parse_ymd(earlier)).alias("__dates"))
        entries.append(("date_order", f"{earlier}, {later}", "__dates"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("check_type"), F.lit(cols).alias("column_names"),
                 F.col(name).cast("bigint").alias("failures")) for kind, cols, name in entries])))
