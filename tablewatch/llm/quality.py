"""Selects documents that read like a target text, by importance resampling.

Two generative models give every text a probability: one of hashed words and word pairs of the target, one of
all documents. The mean logarithm of their ratio, scaled, is a document's log-importance; Gumbel noise makes
the largest sums a random sample without replacement, drawn in proportion to importance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.frames import slices, stored

BUCKETS = 1 << 16


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and of every pair of neighbours, and the text that each belongs to."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    doc = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(pieces)))
    coded = pieces.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))
    codes = np.asarray(coded.indices, dtype=np.int64)
    filled = np.array([w != "" for w in words], dtype=bool)[codes]
    codes, doc = codes[filled], doc[filled]
    own = hashes[codes]
    next_to = doc[1:] == doc[:-1]
    pairs = (own[:-1][next_to] * np.uint64(0x9E3779B97F4A7C15)) ^ own[1:][next_to]
    pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    buckets = np.concatenate([own >> np.uint64(48), pairs >> np.uint64(48)]).astype(np.int64)
    return buckets, np.concatenate([doc, doc[1:][next_to]])


def bucket_shares(texts: DataFrame) -> np.ndarray:
    """The smoothed share of each bucket among all n-grams of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(hashed_ngrams(batch.column("text"))[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = np.ones(BUCKETS)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] += row["n"]
    return counts / counts.sum()


def cutoff(scores: DataFrame, column: str, k: int) -> float:
    """The value that exactly the ``k`` largest values of ``column`` reach, save for ties; found by counting in
    ever narrower bins, so that no task sorts everything."""
    low, high = scores.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1000
        inside = scores.where(F.col(column).between(low, high))
        if width == 0 or low + width == low or inside.count() <= 10_000:
            return inside.orderBy(F.desc(column)).limit(max(1, k)).agg(F.min(column)).first()[0]
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for row in bins:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, per_target: int = 10_000,
             scale: float = 100.0, seed: int = 11) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``priority`` (with the noise) of the documents drawn.

    The target are up to ``per_target`` documents that ``labels`` gives ``quality`` 1, chosen by a hash of their id.
    ``share`` of all documents are drawn, by default the share of good ones among the labels. Null and empty texts
    have the log-importance 0 of a text that says nothing; without a target, or an empty table, nothing is drawn."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    if share is None:
        share = known.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    target = (known.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_target))
    ratio = np.log(bucket_shares(docs.join(F.broadcast(target), "doc_id")) / bucket_shares(docs))

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(texts), 2048):
            part = texts.slice(low, 2048)
            bucket, doc = hashed_ngrams(part)
            sums = np.bincount(doc, weights=ratio[bucket], minlength=len(part))
            out.append(scale * sums / np.maximum(1, np.bincount(doc, minlength=len(part))))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(docs.select("doc_id", weigh("text").alias("log_weight"))
                    .withColumn("priority", F.col("log_weight") - F.log(-F.log(chance))), "importance")
    k = round(share * scored.count())
    return scored.where(F.col("priority") >= cutoff(scored, "priority", k)) if k else scored.limit(0)
