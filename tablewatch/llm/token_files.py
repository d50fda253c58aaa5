"""Compact files of token ids: canonical length-limited Huffman codes with independent, seekable blocks.

A corpus is two Parquet tables. ``codes`` has the code length of every token id, from the counts of the whole
corpus; canonical codes follow from the lengths. ``blocks`` has runs of whole documents in ascending order of
``doc_id``: the position of the run's first id in the corpus, the documents and their lengths, the coded bits,
and the bit offset of every ``STRIDE``-th id, from which decoding can start."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm.bpe import encoder_of, tokenizer_text
from tablewatch.llm.frames import binary_column, give_back_memory, id_and_text, slices, stored
from tablewatch.session import work_dir

STRIDE = 256
LONGEST = 20
REMEMBERED = 600_000  # parts of words that a worker keeps, about 100 MB; the sort before it needs the rest of the memory
BLOCKS = "start long, doc_ids array<long>, lengths array<int>, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Best code lengths of at most ``longest`` bits (package-merge); 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes longer than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    merges, packages = [], np.empty(0, dtype=np.int64)
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        ranks = np.argsort(both, kind="stable")
        merges.append(ranks < len(leaves))
        both = both[ranks]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(leaves) - 2  # of the last merged list; each package stands for two entries one list before
    for is_leaf in reversed(merges):
        n = int(is_leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: consecutive numbers by length, then id."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    if len(used):
        steps = np.uint64(1) << (np.uint64(LONGEST) - lengths[used].astype(np.uint64))
        codes[used] = (np.cumsum(steps) - steps) >> (np.uint64(LONGEST) - lengths[used].astype(np.uint64))
    return codes


def encode_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Big-endian 64-bit words of the coded ids, and the bit offset of every ``STRIDE``-th id."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word, last = starts >> 6, (ends - 1) >> 6
    shift = 64 - (starts & 63) - sizes  # negative when a code runs over into the next word
    code = codes[ids]
    whole = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64),
                     code >> np.maximum(-shift, 0).astype(np.uint64))
    out = np.zeros(int(last[-1]) + 1, dtype=np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.add.reduceat(whole, first)
    over = np.flatnonzero(last > word)
    out[last[over]] += code[over] << (64 + shift[over]).astype(np.uint64)
    return out.astype(">u8"), starts[::STRIDE]


def decode_bits(words: np.ndarray, checkpoints: np.ndarray, n: int, symbol: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block: all stretches between checkpoints advance together by table look-up."""
    words = np.concatenate([words.astype(np.uint64), np.zeros(2, dtype=np.uint64)])
    at = checkpoints.astype(np.int64)
    out = np.empty((STRIDE, len(at)), dtype=np.uint32)
    top = np.uint64(64 - LONGEST)
    for i in range(STRIDE):
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        window = (words[word] << bit) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - bit))
        entry = window >> top
        out[i] = symbol[entry]
        at = np.minimum(at + size[entry], (len(words) - 2) << 6)  # past the last id a stretch just idles
    return out.T.reshape(-1)[:n]


def write_token_files(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", end_id: int = 0,
                      block_ids: int = 1 << 19, tokenizer_dir: str | None = None) -> str:
    """Encodes every document, closed by ``end_id``, and writes the files; returns their folder.

    Null and empty texts hold the end id alone; rows without ``doc_id`` come first, repeated ids stay
    repeated. The ids are kept once between counting and coding, since codes need the whole corpus's counts."""
    spark = docs.sparkSession
    definition = tokenizer_text(tokenizer, tokenizer_dir)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        encoder, start = encoder_of(definition, REMEMBERED), 0
        for batch in slices(batches, "text"):
            ids, ends = encoder.encode(batch.column("text"))
            ids = np.insert(ids, ends, end_id).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            count = np.bincount(ids)
            seen = np.flatnonzero(count)
            for low in range(0, len(ends), 1 << 16):
                high = min(low + (1 << 16), len(ends))
                begin = int(ends[low - 1]) if low else 0
                first = low == 0
                yield pa.RecordBatch.from_pylist([{
                    "start": start + begin, "doc_ids": batch.column("doc_id").slice(low, high - low).to_pylist(),
                    "lengths": np.diff(ends[low:high], prepend=begin).tolist(),
                    "ids": ids[begin:int(ends[high - 1])].tobytes(),
                    "seen": seen.tolist() if first else [], "counts": count[seen].tolist() if first else []}], schema)
            start += len(ids)
        give_back_memory()

    schema = pa.schema([("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                        ("ids", pa.binary()), ("seen", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
    ordered = id_and_text(docs).repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    runs = stored(ordered.mapInArrow(tokenise, "start long, doc_ids array<long>, lengths array<int>, ids binary, "
                                     "seen array<int>, counts array<long>")
                  .withColumn("part", F.spark_partition_id()), "token-runs")
    # The driver sees one row per partition and one per token id of the vocabulary.
    totals = runs.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))
                                      .alias("n")).orderBy("part").collect()
    bases, total = {}, 0
    for row in totals:
        bases[row["part"]] = total
        total += row["n"]
    found = (runs.select(F.explode(F.arrays_zip("seen", "counts")).alias("x")).groupBy("x.seen")
             .agg(F.sum("x.counts").alias("n")).collect())
    counts = np.zeros(max((r["seen"] for r in found), default=0) + 1, dtype=np.int64)
    for row in found:
        counts[row["seen"]] = row["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in range(batch.num_rows):
                row = batch.slice(run, 1)
                ids = np.frombuffer(row.column("ids")[0].as_buffer(), dtype="<u4")
                sizes = row.column("lengths").flatten()
                ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
                cuts = [0, *(np.flatnonzero(np.diff((ends - 1) // block_ids)) + 1).tolist(), len(ends)]
                start = row.column("start")[0].as_py() + bases[row.column("part")[0].as_py()]
                for low, high in zip(cuts, cuts[1:]):
                    begin = int(ends[low - 1]) if low else 0
                    words, checkpoints = encode_bits(ids[begin:int(ends[high - 1])], lengths, codes)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([start + begin]), one_list(row.column("doc_ids").flatten().slice(low, high - low)),
                        one_list(sizes.slice(low, high - low)), pa.array([checkpoints.astype("<u4").tobytes()]),
                        pa.array([words.tobytes()])], names=["start", "doc_ids", "lengths", "checkpoints", "bits"])

    folder = work_dir(spark, "token-files")
    runs.select("part", "start", "doc_ids", "lengths", "ids").mapInArrow(encode, BLOCKS).write.parquet(f"{folder}/blocks")
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, bits int").coalesce(
        1).write.parquet(f"{folder}/codes")
    return folder


def one_list(values: pa.Array) -> pa.Array:
    """A list column with one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the
    decoded ``ids`` as little-endian unsigned 32-bit integers."""
    rows = spark.read.parquet(f"{folder}/codes").collect()  # one row per token id in use
    lengths = np.zeros(max((r["id"] for r in rows), default=0) + 1, dtype=np.uint8)
    for row in rows:
        lengths[row["id"]] = row["bits"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (LONGEST - lengths[used].astype(np.int64))
        symbol, size = np.zeros(1 << LONGEST, dtype=np.uint32), np.ones(1 << LONGEST, dtype=np.uint8)
        symbol[:spans.sum()], size[:spans.sum()] = np.repeat(used, spans), np.repeat(lengths[used], spans)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                sizes = np.asarray(row.column("lengths").flatten(), dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = decode_bits(np.frombuffer(row.column("bits")[0].as_buffer(), dtype=">u8"),
                                  np.frombuffer(row.column("checkpoints")[0].as_buffer(), dtype="<u4"),
                                  int(ends[-1]), symbol, size)
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids").flatten(), pa.array(ends - sizes + row.column("start")[0].as_py()),
                     pa.array(sizes), binary_column(ids.astype("<u4"), ends)], names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
