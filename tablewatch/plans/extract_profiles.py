"""Column profiles that grow with each daily extract, without reading earlier extracts again.

The profile after an extract holds row and null counts and a mergeable sketch of the distinct values of every column. A run
reads the extracts that were not profiled yet and the newest stored profile, and stores one profile for each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.plans.stored import run_key
from tablewatch.session import work_dir
from tablewatch.sources.files import list_dirs, path_exists
from tablewatch.sources.tables import read_table

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 per cent
PROFILE = "extracted_at timestamp_ntz, column_name string, row_count long, null_count long, sketch binary"


def profile_new(spark: SparkSession, extracts: DataFrame, state_dir: str) -> DataFrame:
    """Profiles the extracts (``extracted_at``) that ``state_dir`` doesn't hold yet and returns all profiles so far.

    An extract older than the newest profiled one is an error: the profiles after it would have to be made again."""
    runs = [name for name in list_dirs(spark, state_dir) if path_exists(spark, f"{state_dir}/{name}/_SUCCESS")]
    newest = spark.createDataFrame([], PROFILE)
    new = extracts
    if runs:
        newest = spark.read.schema(PROFILE).parquet(f"{state_dir}/{runs[-1]}")
        last = newest.agg(F.max("extracted_at")).first()[0]
        newest, new = newest.where(F.col("extracted_at") == F.lit(last)), extracts.where(F.col("extracted_at") > F.lit(last))
        known = spark.read.schema(PROFILE).parquet(*[f"{state_dir}/{run}" for run in runs]).select("extracted_at").distinct()
        late = extracts.where(F.col("extracted_at") < F.lit(last)).select("extracted_at").distinct().join(known, "extracted_at", "left_anti").first()
        if late:
            raise ValueError(f"the extract of {late[0]} is older than the last profiled one ({last})")
    times = [r[0] for r in new.select("extracted_at").distinct().collect()]
    if times:
        columns = [c for c in extracts.columns if c != "extracted_at"]
        # Sketches leave out empty text, so every value gets a letter in front.
        added = new.groupBy("extracted_at").agg(*[F.struct(
            F.lit(c).alias("column_name"), F.count("*").alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
            F.hll_sketch_agg(F.concat(F.lit("v"), F.col(c).cast("string")), SKETCH_BITS).alias("sketch")).alias(f"__{i}") for i, c in enumerate(columns)])
        added = added.select("extracted_at", F.inline(F.array(*[f"__{i}" for i in range(len(columns))]))).unionByName(newest)
        ends = spark.createDataFrame([(at,) for at in times], "__end timestamp_ntz")
        so_far = added.join(ends, F.col("extracted_at") <= F.col("__end")).groupBy(F.col("__end").alias("extracted_at"), "column_name").agg(
            F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch"))
        so_far.write.mode("overwrite").parquet(f"{state_dir}/run={run_key(max(times))}")
        runs.append(f"run={run_key(max(times))}")
    return spark.read.schema(PROFILE).parquet(*[f"{state_dir}/{run}" for run in runs]) if runs else newest


def profile_extracts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rows, nulls and distinct values so far of every column of the part and supplier extracts, after each extract."""
    state_dir, out = state_dir or work_dir(spark, "extract-profiles"), None
    for name in ("part_extracts", "supplier_extracts"):
        found = profile_new(spark, read_table(spark, data_dir, name), f"{state_dir}/{name}").select(
            F.lit(name).alias("table_name"), "extracted_at", "column_name", "row_count", "null_count",
            F.hll_sketch_estimate("sketch").cast("double").alias("approx_distinct"))
        out = found if out is None else out.unionByName(found)
    return out
