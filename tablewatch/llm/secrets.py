"""Finds credentials in texts and tells live-looking ones from widely copied examples.

Three kinds of spans are matched directly: assignments to secret-sounding names, access key ids and long
hexadecimal strings. Further candidates are long random-looking strings. Who else holds a candidate decides
about it: one that a single owner keeps in few documents looks like a live credential and is added to the spans;
one that several owners or many documents share is a copied example. Only hashes of the found strings are kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.frames import stored

# Kinds in the order in which spans with the same start are listed: pattern, and the least length of which group.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
# Letters of both cases and digits, or digits and capitals, in one run of at least twenty.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}+"
SPAN = "array<struct<start: int, kind: int, name: string, stop: int, value: string>>"


def _spans(text: Column, name: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches with their places: the stretches between matches and the matches alternate,
    so their lengths add up to the places."""
    whole = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    pieces = F.arrays_zip(whole.alias("whole"), value.alias("value"), gaps.alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        stop = begin + F.coalesce(F.length(piece["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("kind"), F.lit(name).alias("name"), stop.alias("stop"),
                        F.sha2(piece["value"], 256).alias("value"))
        return F.struct(stop.alias("at"), F.when(F.length(piece["value"]) >= least, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda state: state["spans"])).otherwise(
        F.array().cast(SPAN))


def secret_spans(docs: DataFrame, most_owners: int = 1, most_documents: int = 10) -> DataFrame:
    """``doc_id`` and its ``spans`` (start, kind, name, stop, value) sorted by place; offsets in code points, and the
    SHA-256 of what was found as ``value``.

    Matched kinds are always listed. Other random-looking strings are listed as ``live`` if no matched span covers
    them and at most ``most_owners`` values of ``source`` and ``most_documents`` values of ``doc_id`` hold them
    anywhere in the corpus. The ``owners`` and ``documents`` of each span's value are given beside it. Null and empty
    texts have no spans. Whose a document without a source is can't be known, so each is an owner of its own.
    Repeated rows stay repeated and count as one document."""
    text = F.coalesce("text", F.lit(""))
    matched = F.concat(*[_spans(text, name, rank, *rule) for rank, (name, rule) in enumerate(KINDS.items())])
    others = _spans(text, "live", len(KINDS), CANDIDATE, 0, 20)
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               matched.alias("matched"), others.alias("others"))
                   .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    free = F.filter("others", lambda o: ~F.exists("matched", lambda m: (m["start"] < o["stop"]) & (o["start"] < m["stop"])))
    owner = F.struct("source", F.when(F.col("source").isNull(), F.col("doc_id")).alias("doc_id")).alias("owner")
    spans = found.select("row", owner, "doc_id", F.explode(F.concat("matched", free)).alias("span"))
    # Documents first, then owners: a value copied into very many documents is spread over tasks until it is counted.
    holders = (spans.groupBy(F.col("span.value").alias("value"), "owner", "doc_id").agg(F.lit(1).alias("one"))
               .groupBy("value", "owner").agg(F.count("*").alias("n"))
               .groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("documents")))
    live = (F.col("owners") <= most_owners) & (F.col("documents") <= most_documents)
    kept = (spans.join(holders, F.col("span.value") == F.col("value")).where((F.col("span.name") != "live") | live)
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.*", "owners", "documents"))).alias("spans")))
    return found.select("row", "doc_id").join(kept, "row", "left").select("doc_id", "spans")
