"""Packing of tokenised documents into training sequences of a fixed capacity.

The plan depends only on how many pieces there are of each length, so it is made once from that histogram,
whose size the capacity bounds: patterns of a few lengths that fill a sequence are fitted to the histogram by
non-negative least squares, their repeat counts are rounded down, and what is left over is packed by best fit,
largest first. Every piece then finds its place by its rank among the pieces of its length."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.bpe import encoder_of, tokenizer_text
from tablewatch.llm.frames import binary_column, give_back_memory, id_and_text, slices, stored

REMEMBERED = 300_000  # words and parts kept by a worker, about 50 MB: packing follows other work in the same workers
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut every ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit ids. A null or empty text gives one piece with the end id
    alone; repeated rows stay repeated; other columns of ``docs`` are ignored."""
    definition = tokenizer_text(tokenizer, tokenizer_dir)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        encoder = encoder_of(definition, REMEMBERED)
        for batch in slices(batches, "text", 2 << 20):
            ids, ends = encoder.encode(batch.column("text"))
            ids = np.insert(ids, ends, end_id).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(ends, prepend=0)
            counts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            length = np.minimum(capacity, sizes[doc] - piece * capacity)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()),
                 pa.array(piece * capacity, pa.int64()), pa.array(length, pa.int64()),
                 binary_column(ids, np.cumsum(length))], names=["doc_id", "piece", "start", "length", "ids"])
        give_back_memory()

    return id_and_text(docs).mapInArrow(cut, PIECES)


def length_patterns(lengths: list[int], capacity: int, most: int = 6, seconds: int = 8) -> list[tuple[int, ...]]:
    """Combinations of up to ``most`` of the given lengths that fill a sequence to within half a percent:
    for each length, ``seconds`` evenly spread companions, then the largest that still fit."""
    found: set[tuple[int, ...]] = set()
    for first in lengths:
        fitting = bisect_right(lengths, capacity - first)
        for second in {lengths[i] for i in np.linspace(0, fitting - 1, seconds).astype(int)} if fitting else ():
            pattern, room = [first, second], capacity - first - second
            while room and len(pattern) < most and (at := bisect_right(lengths, room)):
                pattern.append(lengths[at - 1])
                room -= lengths[at - 1]
            if room <= capacity // 200:
                found.add(tuple(sorted(pattern, reverse=True)))
    return sorted(found, reverse=True)


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern so that together they come closest to the
    histogram, by accelerated projected gradient steps."""
    items = np.zeros((len(patterns), max(map(len, patterns))), dtype=np.int64)  # length 0 pads a pattern
    for row, pattern in zip(items, patterns):
        row[:len(pattern)] = pattern
    used = items > 0
    target = histogram.astype(float)

    def lengths_of(x: np.ndarray) -> np.ndarray:
        return np.bincount(items.ravel(), weights=(x[:, None] * used).ravel(), minlength=len(target))

    def correlate(r: np.ndarray) -> np.ndarray:
        return (r[items] * used).sum(axis=1)

    x = np.ones(len(patterns))
    for _ in range(20):  # power iteration for the largest eigenvalue, which bounds the step
        x = correlate(lengths_of(x / np.linalg.norm(x)))
    step = 1 / (1.05 * np.linalg.norm(x))
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - step * correlate(lengths_of(ahead) - target))
        quicker = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / quicker * (new - x)
        x, pace = new, quicker
    return x


def packing_plan(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how often each is laid down, using up every piece of the histogram exactly."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def lay(pattern: tuple[int, ...], times: int) -> None:
        plan.append((pattern, times))
        for length, n in Counter(pattern).items():
            left[length] -= n * times

    if left[capacity]:
        lay((capacity,), int(left[capacity]))
    patterns = length_patterns([int(i) for i in np.flatnonzero(left)], capacity)
    if patterns:
        for pattern, repeats in zip(patterns, fit_repeats(patterns, left)):
            times = min(int(repeats), *(int(left[length]) // n for length, n in Counter(pattern).items()))
            if times:
                lay(pattern, times)
    lengths = [int(i) for i in np.flatnonzero(left)]
    while lengths:  # each turn uses up a length or leaves fewer of it than one sequence takes
        pattern, room, taken = [], capacity, Counter()
        at = len(lengths)
        while at and (at := min(at, bisect_right(lengths, room))):
            length = lengths[at - 1]
            n = min(room // length, int(left[length]))
            pattern += [length] * n
            taken[length] = n
            room -= n * length
            at -= 1
        lay(tuple(pattern), min(int(left[length]) // n for length, n in taken.items()))
        lengths = [length for length in lengths if left[length]]
    return plan


def pack(pieces: DataFrame, capacity: int, order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    Sequences are filled from offset 0 without gaps. Pieces of equal length are interchangeable, so ties and
    repeated rows need no order. An empty input gives an empty result. ``pieces`` is read more than once: pass
    a stored table."""
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["count"]
    starts, firsts, offsets = [], [], []
    seen, sequence = np.zeros(capacity + 1, dtype=np.int64), 0
    for pattern, times in packing_plan(histogram, capacity):
        offset = 0
        for length in pattern:
            starts.append((length << 40) + int(seen[length]))
            firsts.append(sequence)
            offsets.append(offset)
            seen[length] += times
            offset += length
        sequence += times
    order = np.argsort(np.array(starts, dtype=np.int64))
    start, first, offset = (np.array(x, dtype=np.int64)[order] for x in (starts, firsts, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 40) + rank.to_numpy()
        at = np.searchsorted(start, key, side="right") - 1
        return pd.DataFrame({"sequence_id": first[at] + key - start[at], "offset": offset[at]})

    # Ranks within a length: salts split frequent lengths, and their counts are summed up before the ranks.
    salts = int(histogram.sum()) // 100_000 + 1
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order_by), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = salted.groupBy("length", "_salt").count().select(
        "length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order_by)) - 1
    return (salted.withColumn("_rank", rank).join(bases, ["length", "_salt"])
            .withColumn("_place", place("length", F.col("_base") + F.col("_rank")))
            .select(*pieces.columns, "_place.*"))


def packed_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", end_id: int = 1,
                     capacity: int = 4096) -> DataFrame:
    """Every piece of every document with its ids and its place in a training sequence."""
    pieces = token_pieces(docs, tokenizer, end_id, capacity)
    return pack(stored(pieces, "token-pieces"), capacity)
