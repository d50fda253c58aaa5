"""Shared helpers of the tests: the data folder, row normalisation and DuckDB queries."""

import math
import os
from decimal import Decimal


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized_rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, oracle_rows):
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(oracle_rows)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
