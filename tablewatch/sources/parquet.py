"""Parquet staging: write a batch to a staging folder and read it back by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def stage_parquet(df: DataFrame, path: str) -> str:
    """Writes the batch as Parquet files into ``path`` (replacing a previous stage there)."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_staged(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Reads staged files selecting columns by name, in the target's column order; only
    those columns are read from the files."""
    return spark.read.parquet(path).select(*columns)
