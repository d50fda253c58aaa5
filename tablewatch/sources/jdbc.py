"""Database tables over JDBC: replacing a table in batches, and reading a whole table in
parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH = 10_000


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_size: int = INSERT_BATCH) -> None:
    """Replaces ``table`` with the batch; each writer task inserts ``batch_size`` rows per
    round trip."""
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))


def read_table_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                      partitions: int, properties: dict | None = None) -> DataFrame:
    """Reads the whole table split into ``partitions`` ranges of ``column``. Spark's
    range predicates leave the first range open below and the last open above, and add
    ``column IS NULL`` to the first, so every row is read exactly once whatever the bounds."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple[int, int]:
    """Minimum and maximum of the split column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=dict(properties or {})).first()
    return int(row["LO"] if "LO" in row.asDict() else row["lo"] or 0), int(row["HI"] if "HI" in row.asDict() else row["hi"] or 0)
