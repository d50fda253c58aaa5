"""Near-duplicate documents by MinHash signatures, sequential Bayesian pruning and exact word shingles.

Texts whose signatures agree in a band are candidates. Their signatures are compared a batch of values at a time; after
each batch, a pair goes when the posterior probability that it is similar enough falls below a chosen miss
probability. Texts that are left are gathered in groups, and every link inside a group is confirmed on the full
sets of shingles. Texts with equal sets are one candidate, and pairs that are connected already are not compared."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.cells import connecting_links, deal_out
from tablewatch.llm.components import components
from tablewatch.llm.frames import binary_column, slices, stored

BANDS, ROWS = 25, 5  # at a similarity of 0.8, one pair in 20,000 agrees in no band
BATCH = 25  # signature values compared at a time
MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CELL_ROWS, CELL_BYTES = 1 << 14, 16 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles; a shorter text is one shingle, a text without
    words has none. Only A to Z are lower-cased, and words end at ASCII white space."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = words.flatten().dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(w) if w else 0 for w in flat.dictionary.to_pylist()], dtype=np.uint64)
    hashes = known[np.asarray(flat.indices)] if len(flat) else known
    bounds = np.asarray(words.offsets, dtype=np.int64)
    full = hashes[hashes != 0]  # white space at an end of a text leaves an empty word there
    bounds = np.concatenate([[0], np.cumsum(hashes != 0)])[bounds - bounds[0]]
    rolled = _mixed(full)
    for i in range(1, width):
        rolled[:-i] = _mixed(rolled[:-i] * np.uint64(31) + full[i:])
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= width:
            sets.append(np.unique(rolled[low:high - width + 1]))
        else:
            whole = xxhash.xxh3_64_intdigest(full[low:high].tobytes(), high - low)
            sets.append(np.array([whole] if high > low else [], dtype=np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of every set under each of ``BANDS * ROWS`` hash functions; no set may be empty."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * m, starts) for m in MULTIPLIERS], axis=1)


def least_matches(similarity: float, miss: float) -> dict[int, int]:
    """How many of the first n signature bytes must agree for a pair to stay, for every n after which it is asked.

    With an even prior, n values of which m agree leave the similarity a Beta(m + 1, n - m + 1) distribution. Its
    tail above a bound is the chance of at most m successes in n + 1 trials. Unequal values share a byte once in 256."""
    bound = similarity + (1 - similarity) / 256
    out = {}
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * bound ** m * (1 - bound) ** (n + 1 - m)
        out[n] = m
    return out


def pruned_matches(bytes_of: np.ndarray, enough: dict[int, int]):
    """Compares rows of signature bytes in batches and tells which pairs are not ruled out."""
    def matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.zeros(len(a), dtype=bool)
        for low in range(0, len(a), 1 << 16):
            left, seen = np.arange(low, min(low + (1 << 16), len(a))), 0
            agreed = np.zeros(len(left), dtype=np.int64)
            for n, m in enough.items():
                agreed += (bytes_of[a[left], seen:n] == bytes_of[b[left], seen:n]).sum(axis=1)
                left, agreed, seen = left[agreed >= m], agreed[agreed >= m], n
            out[left] = True
        return out

    return matches


def _sorted_cells(table: pa.Table, keys: list[str]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The table with the rows of each cell next to each other, a number for each cell, and the sides."""
    columns = np.stack([np.asarray(table.column(c)).astype(np.int64) for c in (*keys, "low", "high")])
    order = np.lexsort(columns)
    group = np.concatenate([[0], np.cumsum((np.diff(columns[:, order], axis=1) != 0).any(axis=0))])
    return table.take(pa.array(order)), group, np.asarray(table.column("side"), dtype=bool)[order]


def _bytes_of(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def _links(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    return pa.table({"a": nodes[a], "b": nodes[b]})


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8, miss: float = 1e-4) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity of ``similarity`` or more are linked;
    ``component_id`` is the smallest ``doc_id`` reached over links, and ``kept`` marks the row that has it. ``miss`` is
    the chance that signatures rule out a pair at the bound. Null, empty and blank texts have no shingles and no links.
    Repeated rows stay and share their component. Rows without ``doc_id`` are linked with nothing and kept, with a null
    component. Shingles are compared as 64-bit hashes."""
    enough = least_matches(similarity, miss)
    percent = round(similarity * 100)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            sets = shingle_sets(batch.column("text"), width)
            some = np.flatnonzero([len(s) for s in sets])
            found = signatures([sets[i] for i in some]) if len(some) else np.empty((0, BANDS * ROWS), dtype=np.uint64)
            place = np.full(len(sets), -1)
            place[some] = np.arange(len(some))
            absent = place < 0
            digest = np.zeros((len(found), BANDS), dtype=np.uint64)
            for row in range(ROWS):
                digest = _mixed(digest * np.uint64(31) + found[:, row::ROWS])
            bands = pa.ListArray.from_arrays(np.arange(0, digest.size + 1, BANDS, dtype=np.int32), digest.ravel().view(np.int64))
            short = binary_column((found & np.uint64(255)).astype(np.uint8).ravel(), np.arange(1, len(found) + 1) * BANDS * ROWS)
            at = pa.array(np.where(absent, 0, place), mask=absent)
            node = pa.array([xxhash.xxh3_64_intdigest(sets[i].tobytes()) for i in some], pa.uint64()).view(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), node.take(at), short.take(at), bands.take(at)],
                names=["doc_id", "n_shingles", "node", "signature", "bands"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(rows.mapInArrow(sign, "doc_id long, n_shingles long, node long, signature binary, bands array<long>"), "signatures")
    known = signed.where("doc_id IS NOT NULL AND node IS NOT NULL")
    # One row for each distinct set of shingles: the smallest document that has it stands for all.
    first = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    distinct = stored(known.join(first, ["node", "doc_id", "n_shingles"], "left_semi").dropDuplicates(["node"]), "distinct-sets")

    def compare(table: pa.Table) -> pa.Table:
        table, group, side = _sorted_cells(table, ["band", "value"])
        a, b = connecting_links(group, side, pruned_matches(_bytes_of(table.column("signature")), enough))
        return _links(table.column("node").to_numpy(), a, b)

    banded = deal_out(distinct.select("node", F.posexplode("bands").alias("band", "value")), ["band", "value"], "node", CELL_ROWS)
    candidates = (banded.join(distinct.select("node", "signature"), "node").groupBy("task").applyInArrow(compare, "a long, b long"))
    groups = stored(components(candidates).withColumnRenamed("root", "group"), "candidate-groups")

    def confirm(table: pa.Table) -> pa.Table:
        table, group, side = _sorted_cells(table, ["group"])
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        likely = pruned_matches(_bytes_of(table.column("signature")), enough)

        def matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            hit = likely(a, b)
            for i in np.flatnonzero(hit):
                one, two = sets[a[i]], sets[b[i]]
                if percent * max(len(one), len(two)) <= 100 * min(len(one), len(two)):
                    both = np.concatenate([one, two])
                    both.sort(kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    hit[i] = 100 * shared >= percent * (len(both) - shared)
                else:
                    hit[i] = False
            return hit

        return _links(table.column("node").to_numpy(), *connecting_links(group, side, matches))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            sets = shingle_sets(batch.column("text"), width)
            flat = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
            own = pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], pa.uint64()).view(pa.int64())
            full = pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "group", "n_shingles", "signature")),
                 binary_column(flat, np.cumsum([len(s) for s in sets]))], names=["node", "group", "n_shingles", "signature", "shingles"])
            yield full.filter(pc.equal(own, batch.column("node")))  # a repeated doc_id may come with another text

    members = distinct.join(groups, "node").select("doc_id", "node", "group", "n_shingles", "signature")
    sets = (rows.join(members, "doc_id").select("node", "group", "n_shingles", "signature", "text")
            .mapInArrow(gather, "node long, group long, n_shingles long, signature binary, shingles binary"))
    sets = stored(sets.dropDuplicates(["node"]), "candidate-sets")
    links = deal_out(sets, ["group"], "node", CELL_BYTES, "n_shingles * 8").groupBy("task").applyInArrow(confirm, "a long, b long")
    roots = stored(components(links), "components")
    placed = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "root").select("node", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.join(named, "node", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
