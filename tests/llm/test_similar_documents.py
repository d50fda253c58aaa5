"""Documents linked by shared shingles, against all pairs of sets."""

import pyarrow as pa
import pytest
from conftest import sentence

from tablewatch.llm import cells, minhash


def sets_of(rows, width):
    out = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        out[doc_id] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or {tuple(words)} - {()}
    return out


def smallest_reached(sets):
    linked = {i: [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])] for i in sets}
    found = {i: i for i in sets}
    for _ in sets:
        found = {i: min([found[i], *(found[j] for j in linked[i])]) for i in sets}
    return found


@pytest.mark.parametrize("limit", [1 << 14, 4])
def test_groups_equal_all_pairs_of_sets(spark, odd_docs, monkeypatch, limit):
    monkeypatch.setattr(minhash, "CELL_ROWS", limit)
    monkeypatch.setattr(minhash, "CELL_BYTES", limit << 10)
    words = [f"w{j}" for j in range(400)]
    near = [(100 + i, " ".join(f"x{i}y{j}" if (i * 13 + j) % (6 + 2 * i) == 0 else w for j, w in enumerate(words))) for i in range(40)]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()] + near + [(200, "a b"), (201, "A\tB "), (202, "b a")]
    sets = sets_of(rows, 2)
    want = smallest_reached(sets)
    got = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), want[i], want[i] == i) for i, _ in rows)
    assert len({want[i] for i, _ in near}) not in (1, len(near))


def test_rows_without_id_and_empty_tables(spark, odd_docs):
    rows = [(None, sentence(1, 40)), (3, sentence(1, 40)), (None, None)]
    got = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 36, None, True), (3, 36, 3, True), (None, 0, None, True)], key=str)
    assert minhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_unlikely_pairs_are_pruned_and_likely_ones_stay():
    enough = minhash.least_matches(0.8, 1e-4)
    assert list(enough) == [25, 50, 75, 100, 125] and enough[25] < 0.8 * 25 and 0.6 * 125 < enough[125] < 0.8 * 125
    sets = minhash.shingle_sets(pa.array([sentence(1, 300), sentence(1, 300) + " more words here", sentence(2, 300)]), 2)
    short = (minhash.signatures(sets) & 255).astype("uint8")
    matches = minhash.pruned_matches(short, enough)
    assert matches(*map(minhash.np.array, ([0, 0, 1], [1, 2, 2]))).tolist() == [True, False, False]


def test_links_connect_what_matches_directly_or_through_others():
    values = minhash.np.array([1, 5, 2, 6, 3, 1, 9])
    group = minhash.np.array([0, 0, 0, 0, 0, 1, 1])
    a, b = cells.connecting_links(group, group > 5, lambda a, b: abs(values[a] - values[b]) <= 1)
    assert sorted(zip(a.tolist(), b.tolist())) == [(0, 2), (1, 3), (2, 4)]
