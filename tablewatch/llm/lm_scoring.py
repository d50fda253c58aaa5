"""Scores texts with a smoothed bigram model held as a weighted backoff automaton.

A state remembers the last word. An arc for every word pair seen in training carries the pair's smoothed
log-probability; a failure arc leads back to the root, whose arcs are add-one word probabilities. One pass
from left to right carries the state of each document and adds up the weights on its way.

The model grows with the corpus, so no task ever holds all of it. Documents are dealt into blocks of about
equal size. Each block asks for the counts of just its own words and pairs; they are summed up by ranges of
key hashes, with one entry per block however often a word occurs, and sent back to the blocks that asked.
From them a block builds the part of the automaton that its texts can reach, and scores them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


class BlockTokens:
    """The words of a block's texts as small integers, each text closed by one end token, with the 64-bit
    keys of its distinct words and word pairs. ``n_ranges`` orders keys by the range that counts them."""

    def __init__(self, texts: pa.ChunkedArray, n_ranges: int):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        lengths = np.asarray(pc.list_value_length(words), dtype=np.int64)
        doc = np.repeat(np.arange(len(lengths)), lengths)
        values = words.flatten()
        filled = pc.not_equal(values, "")  # white space at either end of a text leaves empty pieces
        found = values.filter(filled).dictionary_encode()
        lengths = np.bincount(doc[np.asarray(filled, dtype=bool)], minlength=len(lengths))
        self.end = len(found.dictionary)
        self.words = np.insert(np.asarray(found.indices, dtype=np.int64), np.cumsum(lengths), self.end)
        self.lengths = lengths + 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        keys = np.fromiter((xxhash.xxh64_intdigest(w) for w in [*found.dictionary.to_pylist(), " "]),
                           dtype=np.uint64, count=self.end + 1)
        before = np.concatenate([[self.end], self.words[:-1]]) if len(self.words) else self.words
        self.pairs, self.pair_of = np.unique(before * (self.end + 1) + self.words, return_inverse=True)
        first, second = np.divmod(self.pairs, self.end + 1)
        mixed = keys[first] * np.uint64(0x9E3779B97F4A7C15) ^ keys[second]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.keys = (keys, mixed ^ (mixed >> np.uint64(32)))
        self.ranges = [k % np.uint64(n_ranges) for k in self.keys]
        self.orders = [np.lexsort((k, r)) for k, r in zip(self.keys, self.ranges)]

    def counts(self, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and pair occurs in the texts to learn from."""
        weight = np.repeat(learn, self.lengths)
        return (np.bincount(self.words[weight], minlength=self.end + 1),
                np.bincount(self.pair_of[weight], minlength=len(self.pairs)))


def to_bytes(counts: np.ndarray) -> bytes:
    """Counts in the narrowest unsigned type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def from_bytes(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"u{len(data) // n}").astype(np.int64) if n else np.empty(0, dtype=np.int64)


def _ask(block: int, table: pa.Table, n_ranges: int) -> pa.Table:
    """A block's distinct keys and their counts in it, one row per range and kind (0 words, 1 pairs)."""
    tokens = BlockTokens(table.column("text"), n_ranges)
    rows = []
    for kind, counts in enumerate(tokens.counts(np.asarray(table.column("learn"), dtype=bool))):
        order = tokens.orders[kind]
        edges = np.searchsorted(tokens.ranges[kind][order], np.arange(n_ranges + 1, dtype=np.uint64))
        for r, (low, high) in enumerate(zip(edges, edges[1:])):
            part = order[low:high]
            rows.append({"range": r, "block": block, "kind": kind, "keys": tokens.keys[kind][part].tobytes(),
                         "counts": to_bytes(counts[part])})
    return pa.Table.from_pylist(rows, ASKED)


def _answer(table: pa.Table) -> pa.Table:
    """Sums the counts of a range over all blocks and answers each block in the order of its keys."""
    rows = []
    for kind in (0, 1):
        asked = table.filter(pc.equal(table.column("kind"), kind)).to_pylist()
        keys = [np.frombuffer(row["keys"], dtype=np.uint64) for row in asked]
        found, at = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *keys]), return_inverse=True)
        counts = np.concatenate([np.empty(0), *(from_bytes(row["counts"], len(k)) for row, k in zip(asked, keys))])
        sums = np.bincount(at, weights=counts, minlength=len(found)).astype(np.int64)
        total, distinct, low = int(sums.sum()), int((sums > 0).sum()), 0
        for row, own in zip(asked, keys):
            rows.append({"block": row["block"], "kind": kind, "range": row["range"], "n": len(own), "total": total,
                         "distinct": distinct, "counts": to_bytes(sums[at[low:low + len(own)]])})
            low += len(own)
    return pa.Table.from_pylist(rows, ANSWERED)


class Automaton:
    """States are words, plus the root. ``pair_counts`` belong to ``pairs``, coded as context * width + word."""

    def __init__(self, word_counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, total: int,
                 distinct: int, backoff: float):
        self.width = len(word_counts)
        self.root = self.width
        base = (word_counts + 1) / (total + distinct + 1)
        self.root_arcs = np.log10(base)
        self.next_state = np.where(word_counts > 0, np.arange(self.width), self.root)
        self.failure = np.append(np.where(word_counts > 0, np.log10(backoff), 0), 0.0)
        seen = pair_counts > 0
        self.arcs = np.append(pairs[seen], np.iinfo(np.int64).max)
        context, word = np.divmod(pairs[seen], self.width)
        self.weights = np.append(np.log10((1 - backoff) * pair_counts[seen] / word_counts[context]
                                          + backoff * base[word]), 0)

    def score(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first_state: int) -> np.ndarray:
        """Log10 probability of each text; all texts take their n-th step together, the longest first."""
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        starts = starts[order]
        state = np.full(len(order), self.next_state[first_state])
        total = np.zeros(len(order))
        for step, n in enumerate(active):
            word, now = words[starts[:n] + step], state[:n]
            arc = now * self.width + word
            at = np.searchsorted(self.arcs, arc)
            total[:n] += np.where(self.arcs[at] == arc, self.weights[at], self.failure[now] + self.root_arcs[word])
            state[:n] = self.next_state[word]
        out = np.empty(len(order))
        out[order] = total
        return out


def _score(docs: pa.Table, answers: pa.Table, n_ranges: int, backoff: float) -> pa.Table:
    tokens = BlockTokens(docs.column("text"), n_ranges)
    rows = sorted(answers.to_pylist(), key=lambda row: (row["kind"], row["range"]))
    counts = []
    for kind in (0, 1):
        sent = [from_bytes(row["counts"], row["n"]) for row in rows if row["kind"] == kind]
        counts.append(np.empty(len(tokens.keys[kind]), dtype=np.int64))
        counts[kind][tokens.orders[kind]] = np.concatenate(sent)
    total, distinct = (sum(row[k] for row in rows if row["kind"] == 0) for k in ("total", "distinct"))
    automaton = Automaton(counts[0], tokens.pairs, counts[1], total, distinct, backoff)
    sums = (np.add.reduceat(x[tokens.words], tokens.starts) for x in (automaton.root_arcs, (counts[0] > 0).astype(int)))
    base, known = sums
    return pa.table({"doc_id": docs.column("doc_id"), "held_out": pc.invert(docs.column("learn")),
                     "n_tokens": tokens.lengths, "n_known": known, "train_tokens": np.full(len(known), total),
                     "base_score": base,
                     "score": automaton.score(tokens.words, tokens.starts, tokens.lengths, tokens.end)})


ASKED = pa.schema([("range", pa.int32()), ("block", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()),
                   ("counts", pa.binary())])
ANSWERED = pa.schema([("block", pa.int32()), ("kind", pa.int32()), ("range", pa.int32()), ("n", pa.int32()),
                      ("total", pa.int64()), ("distinct", pa.int64()), ("counts", pa.binary())])


def score_texts(docs: DataFrame, learn: Column, backoff: float = 0.5) -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``learn`` is true.

    ``backoff`` is the share of probability that a known context leaves to single words. A null or empty text
    is its end token alone; rows with a null ``learn`` are held out; repeated rows are scored, and learned
    from, as often as they occur; an empty table gives an empty result."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")).repartition("block")

    asked = blocks.groupBy("block").applyInArrow(
        lambda key, table: _ask(key[0].as_py(), table, n), "range int, block int, kind int, keys binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(
        _answer, "block int, kind int, range int, n int, total long, distinct long, counts binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda left, right: _score(left, right, n, backoff), SCORES)
