"""Ranked lexical search: the documents that score highest for each query, exactly.

Every document is a vector of impacts, one for each query term that it holds, and a query is a vector of term weights.
Documents are searched in buckets of falling vector length. A bucket goes by the Cauchy-Schwarz inequality when its
longest vector can't reach the worst of the best scores so far; inside, the query's weightiest coordinates are
summed and the rest is bounded in the same way. What is left is scored again in whole numbers."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.frames import binary_column, id_and_text, slices, stored

# Bytes that end a term become spaces; A to Z become lower case; digits, letters and all bytes of other scripts stay.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
LENGTH_SHARE = 75  # per cent of the length normalisation that follows a document's length
BUCKET = 2048
FIRST_SEARCHED = 10_000  # documents that set the scores to beat
QUERY_BYTES = 4 << 20  # query text searched in one pass over the documents


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in a row, and where each text's terms end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    plain = data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes().translate(TERM_BYTES) if data else b""
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(plain)])
    words = pc.ascii_split_whitespace(plain)
    flat = words.flatten()
    filled = pc.not_equal(flat, "")  # spaces at an end of a text leave an empty word there
    bounds = np.asarray(words.offsets, dtype=np.int64)
    return flat.filter(filled), np.concatenate([[0], np.cumsum(np.asarray(filled))])[bounds[1:] - bounds[0]]


class Queries:
    """The queries of one pass: for each, its terms (numbers in ``vocabulary``) and how often it holds them."""

    def __init__(self, texts: list[str]):
        flat, ends = terms(pa.array(texts, pa.string()))
        coded = flat.dictionary_encode()
        self.vocabulary = coded.dictionary
        own = np.split(np.asarray(coded.indices), ends[:-1])
        self.terms, self.repeats = zip(*(np.unique(t, return_counts=True) for t in own))
        self.weights = np.zeros(len(self.vocabulary), dtype=np.int64)
        self.documents, self.all_terms = 0, 1

    def weigh(self, documents: int, all_terms: int, holding: dict[int, int]) -> None:
        self.documents, self.all_terms = documents, max(all_terms, 1)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1)))
                                 for t in range(len(self.vocabulary))], dtype=np.int64)

    def vector(self, query: int) -> tuple[np.ndarray, np.ndarray]:
        """A query's terms and weights, the weightiest first."""
        weights = self.weights[self.terms[query]] * self.repeats[query]
        order = np.argsort(-weights, kind="stable")
        return self.terms[query][order], weights[order]


def _arrays(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32)


class Chunk:
    """Documents with their impacts, the longest vectors first."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries):
        length = np.asarray(batch.column("n_terms"))
        size = np.asarray(pc.binary_length(batch.column("terms")), dtype=np.int64) // 4
        term, count = _arrays(batch.column("terms")), _arrays(batch.column("counts")).astype(np.int64)
        spread = 100 - LENGTH_SHARE + (LENGTH_SHARE * length * queries.documents) // queries.all_terms
        impact = (1_000_000_000 * count) // (1000 * count + 8 * np.repeat(spread, size))
        doc = np.repeat(np.arange(len(size)), size)
        norm = np.sqrt(np.bincount(doc, impact.astype(float) ** 2, len(size)))
        order = np.argsort(-norm, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids, self.norms = np.asarray(batch.column("doc_id"))[order], norm[order]
        doc = place[doc]
        order = np.lexsort((doc, term, doc // BUCKET))  # each bucket's entries by term
        self.doc, self.term, self.impact = doc[order], term[order], impact[order]
        self.bucket = np.searchsorted(self.doc // BUCKET, np.arange(-(-len(size) // BUCKET) + 1))

    def best(self, queries: Queries, k: int, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query, documents and scores of its ``k`` best here that reach ``least``."""
        for query in range(len(queries.terms)):
            wanted, weights = queries.vector(query)
            if not len(wanted):
                continue
            rest = np.sqrt(np.cumsum((weights.astype(float) ** 2)[::-1])[::-1]) * (1 + 1e-9)
            focus = max(1, int((rest > rest[0] / 3).sum()))  # what follows adds little to any score
            beyond = float(rest[focus]) if focus < len(rest) else 0.0
            bound = max(1, int(least[query]))
            ids, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
            for number, first in enumerate(range(0, len(self.ids), BUCKET)):
                if rest[0] * self.norms[first] < bound:
                    break
                low, high = self.bucket[number], self.bucket[number + 1]
                held = self.term[low:high]
                last = min(first + BUCKET, len(self.ids))

                def total(own: np.ndarray, factors: np.ndarray) -> np.ndarray:
                    starts, ends = np.searchsorted(held, own), np.searchsorted(held, own, side="right")
                    out = np.zeros(last - first, dtype=np.int64)
                    for start, end, factor in zip((starts + low).tolist(), (ends + low).tolist(), factors.tolist()):
                        out[self.doc[start:end] - first] += factor * self.impact[start:end]  # one entry per document
                    return out

                partial = total(wanted[:focus], weights[:focus])
                left = np.flatnonzero(partial + beyond * self.norms[first:last] >= bound)
                if not len(left):
                    continue
                exact = partial[left] + total(wanted[focus:], weights[focus:])[left]
                hit = exact >= bound
                ids, scores = np.concatenate([ids, self.ids[first + left[hit]]]), np.concatenate([scores, exact[hit]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                if len(ids) == k:
                    bound = max(bound, int(scores[-1]))
            if len(ids):
                yield query, ids, scores


def _blocks(queries: DataFrame) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of the distinct queries, in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in queries.toLocalIterator():
        if texts and size + len(row["text"]) > QUERY_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
    if texts:
        yield ids, texts


def _index(docs: DataFrame, queries: Queries) -> DataFrame:
    """Documents with a term: how many they hold, and which terms of the queries how often."""
    vocabulary = queries.vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat, ends = terms(batch.column("text"))
            found = pc.index_in(flat, value_set=vocabulary)
            lengths = np.diff(ends, prepend=0)
            known = np.asarray(found.is_valid())
            doc = np.repeat(np.arange(len(lengths)), lengths)[known]
            keys, counts = np.unique(doc * len(vocabulary) + np.asarray(found.drop_null()), return_counts=True)
            own = np.cumsum(np.bincount(keys // max(len(vocabulary), 1), minlength=len(lengths)))
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), binary_column((keys % max(len(vocabulary), 1)).astype(np.int32), own),
                 binary_column(counts.astype(np.int32), own)], names=["doc_id", "n_terms", "terms", "counts"])
            yield out.filter(pa.array(lengths > 0))

    return stored(id_and_text(docs).mapInArrow(count, "doc_id long, n_terms long, terms binary, counts binary"), "impact-terms")


def _documents_holding(indexed: DataFrame, size: int) -> dict[int, int]:
    """For every query term, how many documents hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_arrays(batch.column("terms")), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["term", "n"])

    return {r["term"]: r["n"] for r in indexed.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _search(indexed: DataFrame, queries: Queries, k: int, least: np.ndarray) -> DataFrame:
    """The ``k`` best documents of every query (``query``, ``doc_id``, ``score``) among those that reach ``least``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = least.copy()
        for batch in slices(batches, "terms"):
            for query, ids, scores in Chunk(batch, queries).best(queries, k, bounds):
                if len(ids) == k:
                    bounds[query] = max(bounds[query], scores[-1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query), pa.int32()), pa.array(ids), pa.array(scores)],
                                                 names=["query", "doc_id", "score"])

    found = indexed.where("doc_id IS NOT NULL").mapInArrow(search, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` documents that score highest for each query (``item_id``,
    ``text``), if they score above 0; equal scores go by ``doc_id``.

    Null texts have no terms. Every row of ``docs`` counts as a document, repeated ones too; those
    without ``doc_id`` are never returned. Repeated queries are searched once; texts that share an ``item_id`` are ranked apart. Queries are searched in blocks of ``QUERY_BYTES``."""
    spark = docs.sparkSession
    wanted = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, texts in _blocks(wanted):
        block = Queries(texts)
        indexed = _index(docs, block)
        documents, all_terms = indexed.agg(F.count("*"), F.sum("n_terms")).first()
        block.weigh(documents, all_terms or 0, _documents_holding(indexed, len(block.vocabulary)))
        # Documents with many query terms come first: what they score, the others have to reach.
        longest = indexed.orderBy(F.desc(F.length("terms")), "doc_id").limit(FIRST_SEARCHED)
        least = np.zeros(len(texts), dtype=np.int64)
        for row in _search(longest, block, k, least).where(F.col("rank") == k).collect():
            least[row["query"]] = row["score"]
        names = spark.createDataFrame(list(enumerate(ids)), "query int, item_id long")
        found = _search(indexed, block, k, least).join(names, "query").select("item_id", "rank", "doc_id", "score")
        out = out.union(stored(found, "ranked-documents"))
    return out
