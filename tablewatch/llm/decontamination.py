"""Finds passages of a benchmark in documents, allowing for a few edits.

By the q-gram lemma, a passage of ``m`` bytes with at most ``k`` edits still shares ``m + 1 - q * (k + 1)`` of
its q-grams with the benchmark item, all on neighbouring diagonals (position in the text minus position in
the item). Shared q-grams are counted in overlapping bands of diagonals, only bands that reach the bound are
kept, and an alignment within the band decides. No passage within the budget is missed. Short items are found by
the same search with a budget of zero, as whole words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.frames import slices

Q = 8
#: Shared q-grams, or cells of aligned text, that are held at a time.
AT_ONCE = 1 << 22
MATCH = "array<struct<item_id: long, start: long, edits: int>>"
_FOLD = np.arange(256, dtype=np.uint8)  # ASCII letters to lower case, white space to a space
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BITS = np.uint64(64 - 20)


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number."""
    out = np.empty(max(0, len(data) - Q + 1), dtype=np.uint64)
    for first in range(min(Q, len(out))):
        part = data[first:first + (len(data) - first) // Q * Q]
        out[first::Q] = np.frombuffer(part.tobytes(), dtype=np.uint64)
    return out


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive stretches of ``sizes`` that add up to about ``AT_ONCE`` each."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE, prepend=0))
    edges = [0, *(int(c) for c in cuts if c), len(sizes)]
    return (slice(low, high) for low, high in zip(edges, edges[1:]) if low < high)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key once, in order, with the sum of its counts."""
    once, at = np.unique(keys, return_inverse=True)
    return once, np.bincount(at, weights=counts, minlength=len(once)).astype(np.int64)


class PassageIndex:
    """All q-grams of the benchmark items with their places, and the edit budget of each item."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, shortest: int, shortest_edited: int):
        encoded = [(i, _FOLD[np.frombuffer(text.encode(), dtype=np.uint8)]) for i, text in items if text]
        encoded = [(i, data) for i, data in encoded if len(data) >= max(shortest, Q)]
        self.ids = [i for i, _ in encoded]
        self.items = [data for _, data in encoded]
        self.sizes = np.array([len(data) for data in self.items], dtype=np.int64)
        # The lemma's bound must stay positive for the filter to work.
        self.budgets = np.minimum((self.sizes * error_rate).astype(np.int64), self.sizes // Q - 1)
        self.budgets[self.sizes < shortest_edited] = 0
        self.whole = self.sizes < shortest_edited
        grams = [_grams(data) for data in self.items]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.empty(0, dtype=np.int64)
        flat = np.concatenate(grams) if grams else np.empty(0, dtype=np.uint64)
        order = np.argsort(flat, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.grams * _SPREAD) >> _BITS] = True

    def shared(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Item and diagonal of every q-gram that ``data`` shares with an item, some at a time: a text and an item that
        repeat one q-gram share it as often as the product of both counts."""
        for low in range(0, len(data), 1 << 20):
            grams = _grams(data[low:low + (1 << 20) + Q - 1])
            hits = np.flatnonzero(self.maybe[(grams * _SPREAD) >> _BITS])
            at = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
            same = self.grams[at] == grams[hits]
            hits, at = hits[same], at[same]
            for part in _parts(self.count[at]):
                n = self.count[at[part]]
                entry = np.arange(n.sum()) + np.repeat(self.first[at[part]] - (np.cumsum(n) - n), n)
                yield self.item[entry], np.repeat(hits[part] + low, n) - self.place[entry]

    def bands(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and first diagonal of the bands whose q-gram count reaches the bound."""
        keys, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for item, diagonal in self.shared(data):
            band = diagonal // (self.budgets[item] + 1) + 1  # may be negative; each lies in this band and the one before
            more, n = np.unique((item << 40) + band + (1 << 20), return_counts=True)
            keys, counts = _summed(np.concatenate([keys, more]), np.concatenate([counts, n]))
        both, counts = _summed(np.concatenate([keys, keys - 1]), np.concatenate([counts, counts]))
        item, band = both >> 40, (both & ((1 << 40) - 1)) - (1 << 20) - 1
        kept = counts >= self.sizes[item] + 1 - Q * (self.budgets[item] + 1)
        return item[kept], band[kept] * (self.budgets[item[kept]] + 1)

    def align(self, data: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each band, the fewest edits between its item and a stretch of ``data`` inside the band, and where
        the stretch ends. All bands take the same row of their alignment at a time, the longest items first."""
        order = np.argsort(-self.sizes[item], kind="stable")
        item, diagonal = item[order], diagonal[order]
        sizes, widths = self.sizes[item], 2 * (self.budgets[item] + 1)
        column = np.arange(widths.max(initial=1))
        place = diagonal[:, None] + np.arange(sizes.max(initial=0) + len(column))
        window = np.where((place >= 0) & (place < len(data)), data[np.clip(place, 0, len(data) - 1)], 0)
        letters = np.zeros((len(item), sizes.max(initial=0)), dtype=np.uint8)
        for row, i in zip(letters, item):
            row[:self.sizes[i]] = self.items[i]
        outside = np.where(column < widths[:, None], 0, 1 << 20)
        cost = outside.copy()
        edits, ends = np.zeros(len(item), dtype=np.int64), np.zeros(len(item), dtype=np.int64)
        for row in range(letters.shape[1]):
            n = int(np.searchsorted(-sizes, -row, side="left"))
            step = cost[:n] + (window[:n, row:row + len(column)] != letters[:n, row, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:n, 1:] + 1)
            cost[:n] = np.minimum.accumulate(step - column, axis=1) + column + outside[:n]
            done = slice(int(np.searchsorted(-sizes, -row - 1, side="left")), n)
            best = cost[done].argmin(axis=1)
            edits[done] = cost[done].min(axis=1)
            ends[done] = diagonal[done] + row + 1 + best
        back = np.argsort(order)
        return edits[back], ends[back]

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items it contains, with the fewest edits found for each."""
        gap = np.zeros(int(self.budgets.max(initial=0)) + Q, dtype=np.uint8)  # longer than any budget
        encoded = [np.frombuffer(t.as_buffer(), dtype=np.uint8) if t.is_valid and len(t.as_buffer()) else gap[:0]
                   for t in texts]
        data = _FOLD[np.concatenate([x for part in encoded for x in (part, gap)] or [gap])]
        starts = np.cumsum([0, *(len(part) + len(gap) for part in encoded)])
        found: list[dict[int, dict]] = [{} for _ in encoded]
        all_items, diagonals = self.bands(data)
        longest_first = np.argsort(-self.sizes[all_items], kind="stable")
        for part in _parts(self.sizes[all_items[longest_first]]):
            items = all_items[longest_first[part]]
            aligned = self.align(data, items, diagonals[longest_first[part]])
            for item, edits, end in zip(items.tolist(), *(x.tolist() for x in aligned)):
                doc = int(np.searchsorted(starts, end - 1, side="right")) - 1
                if edits <= self.budgets[item] and edits < found[doc].get(item, {"edits": 1 << 30})["edits"]:
                    start = end - int(self.sizes[item])
                    if self.whole[item] and (_IN_WORD[data[[start, end - 1]]] & _IN_WORD[data[[start - 1, end]]]).any():
                        continue  # part of a longer word
                    found[doc][item] = {"item_id": self.ids[item], "start": max(0, start - int(starts[doc])), "edits": edits}
        return [list(matches.values()) for matches in found]


def benchmark_passages(text: Column | str, benchmark: DataFrame, error_rate: float = 0.1, shortest: int = Q,
                       shortest_edited: int = 32, most_bytes: int = 64 << 20) -> Column:
    """The benchmark items (``item_id``, ``text``) that a text contains with up to ``error_rate`` edits per byte,
    where each passage starts (in UTF-8 bytes, give or take its edits), and its edits.

    Case of ASCII letters and the kind of white space don't count. Null and empty texts contain nothing. Items under
    ``shortest_edited`` bytes count only as whole words without an edit. Null items and those under ``shortest`` bytes
    (8 at least), which occur by chance, are not searched for. The index of the items goes to every task, so a
    benchmark over ``most_bytes`` is refused; pass it in parts."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the benchmark holds {size} bytes of text; search for {most_bytes} at a time")
    items = [(row["item_id"], row["text"]) for row in benchmark.select("item_id", "text").distinct().collect()]
    index = PassageIndex(items, error_rate, shortest, shortest_edited)

    @F.arrow_udf(MATCH)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("edits", pa.int32())]))
        if not index.ids:
            return pa.array([[] for _ in texts], kind)
        rows = []
        for part in slices([pa.record_batch([texts], ["text"])], "text", 2 << 20):
            rows += index.find(part.column("text"))
        return pa.array(rows, kind)

    return find(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """One row per document and benchmark item found in it."""
    found = docs.select("doc_id", F.explode(benchmark_passages("text", benchmark, error_rate)).alias("match"))
    return found.select("doc_id", "match.*")


def decontaminate(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    return docs.where(F.size(benchmark_passages("text", benchmark, error_rate)) == 0)
