"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints that differ in at most ``radius`` of 64 bits agree in at least one of ``radius + 1`` bands, so
only fingerprints that share a band are compared: exactly, in tiles, by exclusive-or and bit counts. Within a
band's bucket they are sorted by their number of set bits; tiles whose numbers lie further apart than the
radius are skipped. A bucket passes on one link per fingerprint to the smallest it is connected with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.components import components
from tablewatch.llm.frames import stored

TILE = 1 << 10
CELL = 1 << 14


def _text_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    out = np.zeros(len(texts), dtype=np.uint64)
    for i, parts in enumerate(words):
        parts = [w for w in parts.as_py() if w]
        if not parts:
            continue
        text = " ".join(parts).encode()
        ends = np.cumsum([len(w.encode()) + 1 for w in parts])
        starts = [0, *ends[:-1].tolist()]
        last = (ends[width - 1:] - 1).tolist() if len(parts) >= width else [len(text)]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(text[a:b], 42) for a, b in zip(starts, last)], dtype=">u8")
        ones = np.zeros(64, dtype=np.int64)
        for low in range(0, len(hashes), 1 << 16):
            ones += np.unpackbits(hashes[low:low + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
    return out


def fingerprint(text: Column | str, width: int = 4) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long; a text without words gives zero."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(_text_fingerprints(texts, width).view(np.int64))

    return of(text)


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def link_bucket(prints: np.ndarray, side: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of one that stands for all it is connected with here.

    ``side`` splits a bucket in two when only links between its halves are asked for; else it is all zero."""
    counts = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(counts, kind="stable")
    prints, counts, side = prints[order], counts[order], side[order]
    parent = np.arange(len(prints))
    across = side.any() and not side.all()
    for low in range(0, len(prints), TILE):
        high = min(low + TILE, len(prints))
        for left in range(low, int(np.searchsorted(counts, counts[high - 1] + radius, side="right")), TILE):
            right = min(left + TILE, len(prints))
            near = np.bitwise_count(prints[low:high, None] ^ prints[None, left:right]) <= radius
            if across:
                near &= side[low:high, None] != side[None, left:right]
            a, b = np.nonzero(near)
            a, b = parent[a + low], parent[b + left]
            new = a != b
            if new.any():
                for x, y in np.unique(np.stack([a[new], b[new]], axis=1), axis=0).tolist():
                    x, y = sorted((_root(parent, x), _root(parent, y)))
                    parent[y] = x
                while (parent != parent[parent]).any():
                    parent = parent[parent]
    out = np.empty(len(order), dtype=np.int64)
    out[order] = order[parent]
    return out


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (long column ``print``) that connect all those within
    ``radius`` bits, directly or through others. Buckets over ``CELL`` rows are dealt out in pairs of parts."""
    edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
    bands = F.array(*[F.shiftrightunsigned("print", low).bitwiseAND((1 << (high - low)) - 1)
                      for low, high in zip(edges, edges[1:])])
    banded = prints.select("print", F.posexplode(bands).alias("band", "value"))
    sizes = banded.groupBy("band", "value").agg(F.ceil(F.count("*") / CELL).alias("parts"))
    cells = (banded.join(sizes, ["band", "value"])
             .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("print", "band", "value", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high"), (F.col("part") > F.col("other")).alias("side"))
             .withColumn("task", F.when(F.col("high") == 0, F.pmod(F.xxhash64("band", "value"), F.lit(512)))
                         .otherwise(F.xxhash64("band", "value", "low", "high"))))

    def link(table: pa.Table) -> pa.Table:
        own = table.column("print").to_numpy().view(np.uint64)
        keys = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("band", "value", "low", "high")])
        order = np.lexsort(keys)
        change = np.flatnonzero((np.diff(keys[:, order], axis=1) != 0).any(axis=0)) + 1
        side = np.asarray(table.column("side"), dtype=bool)
        other = own.copy()
        for group in np.split(order, change):
            if len(group) > 1:
                other[group] = own[group[link_bucket(own[group], side[group], radius)]]
        linked = own != other
        return pa.table({"a": own[linked].view(np.int64), "b": other[linked].view(np.int64)})

    return cells.groupBy("task").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest ``doc_id`` reached through
    fingerprints within ``radius`` bits.

    Null and empty texts share the fingerprint zero. Repeated rows stay repeated. Rows without ``doc_id`` take
    part and get the component of the others; where a component has no ``doc_id`` at all, it is null."""
    prints = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint("text", width).alias("print")),
                    "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = stored(components(near_links(distinct, radius)).select(F.col("node").alias("print"), "root"), "roots")
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                                              "component_id")


def one_of_each_group(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """The documents whose ``doc_id`` is the smallest of their near-duplicate group, with all their columns.

    Rows equal in ``doc_id`` and ``text`` are one document. Rows without ``doc_id`` can't be named as anyone's copy
    and stay."""
    groups = near_duplicate_groups(docs, width, radius)
    first = groups.where("doc_id = component_id").select("doc_id").distinct().withColumn("_first_of_group", F.lit(True))
    kept = docs.join(first, "doc_id", "left").where("_first_of_group OR doc_id IS NULL").select(*docs.columns)
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id IS NULL"))
