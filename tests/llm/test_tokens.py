"""Packing and token files against the tokenizers library itself."""

import os
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewatch.llm import packing, token_files
from tablewatch.llm.bpe import ColumnEncoder, tokenizer_text


def library_ids(docs, name, end_id):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return sorted((r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, end_id]) for r in docs.collect())


def test_packed_pieces_hold_every_token_once_without_gaps(odd_docs):
    rows = packing.packed_documents(odd_docs, capacity=512).collect()
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        pieces[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    want = defaultdict(list)
    for doc_id, ids in library_ids(odd_docs, "word_bpe_49k.json", 1):
        want[doc_id] += ids
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in want.items()}
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and r.length * 4 == len(r.ids)
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512 and len(ends) <= -(-sum(ends.values()) // 512) + 1


def test_token_files_give_back_every_id_in_order(spark, odd_docs):
    rows = token_files.read_token_files(spark, token_files.write_token_files(odd_docs, block_ids=1000)).collect()
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in sorted(rows, key=lambda r: r.start)]
    assert got == library_ids(odd_docs, "byte_bpe_50k.json", 0)
    assert [r.start for r in sorted(rows, key=lambda r: r.start)] == np.cumsum([0, *(len(i) for _, i in got[:-1])]).tolist()


def test_code_lengths_are_limited_and_fill_the_code_space():
    lengths = token_files.code_lengths(np.array([2 ** i for i in range(40)] + [0]), longest=12)
    assert lengths.max() == 12 and lengths[-1] == 0 and sum(0.5 ** int(n) for n in lengths if n) == 1


def test_empty_tables(spark, no_docs):
    assert packing.packed_documents(no_docs).count() == 0
    assert token_files.read_token_files(spark, token_files.write_token_files(no_docs)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_work_grows_with_the_parts_of_words_not_with_the_words(name):
    stems = [a + b for a in ("river", "Éte", "old", "boat", "Ñu") for b in ("s", "ing", "ö", "A", "er", "ly")]
    marks = [".", ",", "!?", "...", ";:", ",.", "?"]
    words = [f"{a}{mark}{between}{b}" for a in stems for b in stems for mark in marks for between in ("", "\n")]
    odd = ["x1", "don't", "\nend", "Ġa", "\0", "\1b", "a\n\nb", "...\n", "日本", "a\t", ""]
    texts = [" ".join(words), words[1], ". " + " ".join(odd), "", *odd]
    encoder, calls = ColumnEncoder(tokenizer_text(name)), Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        ids, ends = encoder.encode(pa.array(texts))
    finally:
        sys.setprofile(None)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert calls["call"] < len(words) / 4
