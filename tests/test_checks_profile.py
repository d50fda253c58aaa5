"""Checks and profiles on small tables built here, including planted violations."""

from pyspark.sql import functions as F

from tablewatch.operators import checks


def test_duplicate_keys_with_nulls_equal(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k bigint")
    r = checks.duplicate_key_count(df, ["k"]).first()
    assert (r.row_count, r.surplus_rows, r.duplicated_keys) == (5, 3, 2)
    assert [tuple(x) for x in checks.check_unique(df, ["k"]).collect()] == [(1, 3)]


def test_date_order_counts(spark):
    rows = [("1996-01-05", "1996-01-04"), ("1996-01-05", "1996-01-05"), (" 1996-01-05", "1996-01-01 "),
            ("1996-02-30", "1996-01-01"), ("31/12/1995", None), (None, None), ("", "1996-01-01")]
    df = spark.createDataFrame(rows, "s string, r string")
    r = checks.date_order_counts(df, "s", "r").first()
    assert (r.lines, r.early_receipts, r.unparsed) == (7, 2, 3)


def test_foreign_keys_distinct_and_samples(spark):
    child = spark.createDataFrame([(k,) for k in [5, 5, 3, None, 20, 11, 12, 13, 14, 15, 16, 17, 18, 19, 1]], "c bigint")
    parent = spark.createDataFrame([(1,), (None,)], "p bigint")
    r = checks.missing_foreign_keys(child, "c", parent, "p", "c -> p").first()
    assert r.missing_count == 12
    assert r.samples == [3, 5, 11, 12, 13, 14, 15, 16, 17, 18]
    rel = checks.check_relationships(child, "c", parent, "p")
    assert rel.count() == 13


def test_accepted_values_exact(spark):
    df = spark.createDataFrame([("BUILDING",), (" building",), ("RETAIL",), ("RETAIL",), (None,)], "s string")
    got = {tuple(r) for r in checks.check_accepted_values(df, "s", ["BUILDING"]).collect()}
    assert got == {(" building", 1), ("RETAIL", 2)}


def test_childless_keeps_null_keys(spark):
    parent = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    child = spark.createDataFrame([(1,), (None,)], "k bigint")
    got = sorted(checks.rows_without_children(parent, "k", child, "k").collect(), key=lambda r: (r.k is None, r.k))
    assert [r.k for r in got] == [2, None]


def test_failing_rows_predicate_null_passes(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (None,)], "p double")
    assert checks.failing_rows(df, F.col("p") < 0).count() == 1
