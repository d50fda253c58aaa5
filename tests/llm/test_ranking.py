"""Ranked search against scoring every document in plain Python."""

import math
import re
from collections import Counter

from conftest import sentence

from tablewatch.llm import ranking


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(queries, docs, k):
    held = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs if terms_of(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    out = []
    for item_id, text in set(queries):
        scores = []
        for doc_id, counts in held:
            spread = 25 + 75 * sum(counts.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in held) + 1)))
                                * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * spread)) for t in terms_of(text)), doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k]) if score < 0]
    return sorted(out)


def test_best_documents_equal_a_full_scan(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(ranking, "BUCKET", 7)
    monkeypatch.setattr(ranking, "FIRST_SEARCHED", 20)
    monkeypatch.setattr(ranking, "QUERY_BYTES", 100)  # several blocks
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(100 + i, sentence(i, 5 + i % 40)) for i in range(150)]
    queries = [(1, sentence(3, 9)), (2, "ÜBER über ñ"), (3, "river river boats9 old0"), (4, None), (5, "..."), (6, "absent"), (1, sentence(3, 9))]
    got = ranking.best_documents(spark.createDataFrame(queries, "item_id long, text string"),
                                 spark.createDataFrame(docs, "doc_id long, text string"), k=6)
    assert sorted(map(tuple, got.collect())) == plain_ranking([q for q in queries if q[1]], docs, 6)


def test_empty_tables_and_rows_without_id(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranking.best_documents(queries, no_docs).count() == 0
    assert ranking.best_documents(queries.limit(0), odd_docs).count() == 0
    docs = spark.createDataFrame([(None, "one two"), (5, "one three"), (6, "four")], "doc_id long, text string")
    assert [r.doc_id for r in ranking.best_documents(queries, docs).collect()] == [5]
