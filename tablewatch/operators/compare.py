"""Row-level comparison of two tables that share a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _row_hash(columns: list[str]) -> Column:
    """A hash of a row in which null differs from every value, wherever it stands."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def row_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Every ``key`` whose sets of rows differ between two tables, compared on the columns of ``source``: how many distinct
    rows each side has, a ``status``, and for single rows that changed the names of the differing columns.

    Only hashes of the rows are shuffled, and they are counted map-side, so a key with very many rows costs no more than
    any other. Whole rows are compared for the changed keys alone. Null is one key, reported as ``no_key``."""
    columns = source.columns
    target = target.select(*[F.col(f.name).cast(f.dataType) for f in source.schema.fields])
    sides = (source.select(key, _row_hash(columns).alias("__hash"), F.lit(True).alias("__source"))
             .unionByName(target.select(key, _row_hash(columns).alias("__hash"), F.lit(False).alias("__source"))))
    rows = sides.groupBy(key, "__hash").agg(F.bool_or("__source").alias("__in_source"), F.bool_or(~F.col("__source")).alias("__in_target"))
    keys = rows.groupBy(key).agg(F.count_if("__in_source").alias("source_rows"), F.count_if("__in_target").alias("target_rows"),
                                 F.count_if(F.col("__in_source") != F.col("__in_target")).alias("__unequal")).where("__unequal > 0")
    status = (F.when(F.col(key).isNull(), "no_key").when(F.col("target_rows") == 0, "missing").when(F.col("source_rows") == 0, "extra")
              .when((F.col("source_rows") > 1) | (F.col("target_rows") > 1), "conflicting").otherwise("changed"))
    keys = keys.select(key, status.alias("status"), "source_rows", "target_rows")
    changed = keys.where("status = 'changed'").select(key)

    def single(table: DataFrame, name: str) -> DataFrame:
        """The one row that each changed key has, however often it is repeated."""
        return table.join(changed, key, "left_semi").groupBy(key).agg(F.any_value(F.struct(*columns)).alias(name))

    unequal = F.array_compact(F.array(*[F.when(~F.col(f"__s.{c}").eqNullSafe(F.col(f"__t.{c}")), c) for c in columns if c != key]))
    pairs = single(source, "__s").join(single(target, "__t"), key).select(key, unequal.alias("changed_columns"))
    return (keys.join(pairs, key, "left")
            .withColumn("changed_columns", F.coalesce("changed_columns", F.array().cast("array<string>"))))
