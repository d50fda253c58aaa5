"""Turns raw documents into packed training sequences, one stage after another.

Each stage reads the table that the one before it wrote, so a stage can be run again by itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import decontamination, line_templates, packing, simhash, toxicity
from tablewatch.llm.frames import stored
from tablewatch.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents with a toxicity of 0.7 or more, as learned from the labelled ones."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return docs.where(toxicity.toxicity("text", docs, labels, learn=F.lit(True))["score"] < 0.7)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines out of ``text`` that earlier documents already hold; ``n_chars`` follows."""
    cleaned = line_templates.without_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.one_of_each_group(docs, width=4, radius=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of what is left, with their places in sequences of 4,096."""
    return packing.packed_documents(docs, "word_bpe_49k.json", end_id=1, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over ``documents`` and returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage-" + name.replace(" ", "-"))
    return docs
