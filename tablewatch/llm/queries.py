"""Each operator applied to its whole table with production parameters, one function per query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import (decontamination, line_templates, lm_scoring, minhash, nearest, packing, quality, ranking, secrets, simhash,
                            token_files, toxicity)
from tablewatch.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), "word_bpe_49k.json", end_id=1, capacity=4096)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(packing.stored(digests, "token-pieces"), 4096)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as compact token files and read back, with a checksum of each document's ids."""
    folder = token_files.write_token_files(_table(spark, data_dir, "documents"))
    return token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one seventh of them, chosen by id, is held out from training."""
    docs = _table(spark, data_dir, "documents")
    return lm_scoring.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies that it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), width=4, radius=4)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with up to one edit in ten bytes."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, chosen by id, is held out from training."""
    docs = _table(spark, data_dir, "documents")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    found = toxicity.toxicity("text", docs, _table(spark, data_dir, "labels"), learn=third != 1)
    return (docs.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                    "found.spans"))


def drop_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents already held, and how many were dropped."""
    docs = _table(spark, data_dir, "documents")
    return line_templates.without_recurring_lines(docs.select("doc_id", "text"), dropped="n_dropped")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the matched spans, and all spans."""
    found = secrets.secret_spans(_table(spark, data_dir, "documents"))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["stop"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["name"] == name)).cast("long").alias(f"n_{name}")

    matched = F.filter(spans, lambda s: s["name"] != "live")
    shared = F.size(F.filter(spans, lambda s: s["owners"] > 1)).cast("long")
    return found.select("doc_id", *[count(name) for name in secrets.KINDS], F.sha2(listed(matched), 256).alias("base_sha256"),
                        listed(spans).alias("spans"), count("live"), shared.alias("n_shared"))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    return nearest.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def draw_quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by how much they read like those labelled good; as many as the labels find good."""
    return quality.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each group to keep."""
    return minhash.near_duplicate_groups(_table(spark, data_dir, "documents"), width=2, similarity=0.8)


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.best_documents(_table(spark, data_dir, "benchmark"), _table(spark, data_dir, "documents"), k=10)
