"""Small helpers that the text operators share: narrow inputs, stored tables, Arrow columns."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.session import work_dir


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text``; a null text becomes the empty text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Writes ``df`` once to the shared work folder and reads it back, so that later jobs neither repeat
    its work nor depend on the executors that did it."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows into parts whose ``column`` holds about ``max_bytes``, to bound memory."""
    for batch in batches:
        values = batch.column(column)
        if not len(values):
            continue
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(values), 0), dtype=np.int64))
        cuts = np.flatnonzero(np.diff(sizes // max_bytes, prepend=0)) if sizes[-1] > max_bytes else []
        edges = [0, *(int(c) for c in cuts if c), batch.num_rows]
        for low, high in zip(edges, edges[1:]):
            yield batch.slice(low, high - low)


def give_back_memory() -> None:
    """Returns freed memory to the system: Python workers live on, and what follows in the executor needs the room."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def binary_column(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``data`` as one binary value each; ``ends`` are element offsets."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                          pa.py_buffer(np.ascontiguousarray(data))])


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the given stretches, one stretch after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)
