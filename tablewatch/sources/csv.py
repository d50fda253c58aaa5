"""Headered CSV files: reading with declared types, and a manifest of data files with their
row counts and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tablewatch.sources.files import path_exists


def write_csv(df: DataFrame, path: str) -> str:
    """Writes UTF-8 CSV files with a header line, quoting fields where needed and keeping
    leading and trailing spaces."""
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads headered CSV with declared column types. A path that does not exist is an
    error (Spark raises on a missing path; an existing empty folder reads as no rows)."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return (spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').option("mode", "FAILFAST").schema(schema).csv(path))


def count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each CSV file under ``folder``, headers included, as ``file_path`` and ``records``.

    Files are read as lines, so that several tasks share a large one. A line break between quotes doesn't end a record, and
    an empty line outside quotes is none. Only lines that are empty or hold an odd number of quotes can tell; each block of
    a file lists these by their place."""
    lines = (spark.read.option("pathGlobFilter", "*.csv").text(folder)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), (F.length("value") == 0).alias("empty"),
                     (F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).alias("odd")))
    blocks = lines.groupBy("file_path", "block").agg(
        F.count("*").alias("lines"), F.min("at").alias("first"),
        F.collect_list(F.when(F.col("odd") | F.col("empty"), F.struct("at", "odd"))).alias("marks"))
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("start", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    marks = blocks.select("file_path", "start", "first", F.explode("marks").alias("mark")).select(
        "file_path", (F.col("start") + F.col("mark.at") - F.col("first")).alias("line"), F.col("mark.odd").alias("odd"))
    quoted = F.sum(F.col("odd").cast("int")).over(Window.partitionBy("file_path").orderBy("line")) % 2 == 1
    # Lines from an opening quote up to the one that closes it end no record.
    no_end = (F.when(F.col("odd"), F.when(F.col("quoted"), -F.col("line")).otherwise(F.col("line")))
              .otherwise(F.when(F.col("quoted"), 0).otherwise(1)))
    without = marks.withColumn("quoted", quoted).groupBy("file_path").agg(F.sum(no_end).alias("no_end"))
    return (blocks.groupBy("file_path").agg(F.sum("lines").alias("lines")).join(without, "file_path", "left")
            .select("file_path", (F.col("lines") - F.coalesce("no_end", F.lit(0))).alias("records")))


def dataset_manifest(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """One row per data file of each table folder under ``root``: table_name, file_path,
    rows (data lines, header excluded) and bytes (length on disk).

    The file listing comes from a ``binaryFile`` scan of lengths only and the row counts
    from a count that splits large files; the listing is the left side,
    so a file holding only a header still appears, with 0 rows."""
    out = None
    for table in tables:
        folder = f"{root.rstrip('/')}/{table}"
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
                   .select(F.col("path").alias("file_path"), F.col("length").alias("bytes")))
        counts = count_records(spark, folder).select("file_path", F.greatest(F.col("records") - 1, F.lit(0)).alias("rows"))
        part = (listing.join(counts, "file_path", "left")
                .select(F.lit(table).alias("table_name"), "file_path",
                        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), F.col("bytes").cast("bigint")))
        out = part if out is None else out.unionByName(part)
    return out
