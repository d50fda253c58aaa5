"""Reading the input tables of a data folder: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewatch.sources.files import is_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` of ``data_dir``; filters and projections applied later are pushed
    into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern under which a stream finds the files of table ``name``, be it one
    Parquet file or a folder of them."""
    if is_dir(spark, table_path(data_dir, name)):
        return table_path(data_dir, name), "*.parquet"
    return data_dir, f"{name}.parquet"
