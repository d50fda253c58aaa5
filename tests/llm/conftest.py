import os
from pathlib import Path

import pytest

# Python workers import the library, too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))

WORDS = "the river carries old boats past quiet fields while children watch from stone bridges near town".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * (seed % 5 + 1) + i * i) % len(WORDS)] + str((seed * i) % 9) for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty, blank and very long texts, copies, repeated rows, and columns that clash with inner names."""
    texts = [None, "", " \n\t ", "One", sentence(1, 60), sentence(1, 60), sentence(2, 30_000), "É  über\x0b<|endoftext|> ñ",
             sentence(3, 12) + "\n" + sentence(4, 12), sentence(3, 12) + "\n" + sentence(5, 12)]
    rows = [(i, text, None if i % 3 else f"src{i % 2}", "x", 1, 2, 3, 4) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4]], "doc_id long, text string, source string, doc string, pos int, "
                                 "print int, length int, block int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
