"""Approximate counts that are kept or passed on as sketches, against exact ones."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tablewatch.plans import lineage
from tablewatch.plans.extract_profiles import profile_extracts, profile_new


def test_reach_equals_the_listed_pairs_on_a_small_graph(spark, sf01):
    got = {r.node_id: (r.descendants, r.ancestors) for r in lineage.lineage_reach(spark, sf01).collect()}
    pairs = lineage.downstream_assets(spark, sf01).select("root", "node_id").collect()
    want = {node: [0, 0] for node in got}
    for root, node in pairs:
        want[root][0] += 1
        want[node][1] += 1
    assert got == {node: tuple(counts) for node, counts in want.items()} and pairs


def test_reach_of_a_large_random_graph_is_close(spark):
    pick, n = random.Random(3), 4000
    edges = [(i, pick.randrange(i)) for i in range(1, n) for _ in range(3)] + [(0, 5), (7, 7)]  # a cycle and a loop
    below, out = {}, {i: set() for i in range(n)}
    for a, b in edges:
        out[a].add(b)
    for i in range(n):  # whole sets, in an order in which all that follows is known, and once more for the cycle
        below[i] = set().union(out[i], *(below.get(j, ()) for j in out[i]))
    for _ in range(2):
        for i in range(n):
            below[i] = set().union(below[i], *(below[j] for j in out[i]))
    df = spark.createDataFrame([(str(a), str(b)) for a, b in edges], "upstream_node string, downstream_node string")
    got = {int(r.node_id): r.descendants for r in lineage.reach_both_ways(df, smallest=256).collect()}
    assert len(got) == n and max(len(s) for s in below.values()) > 600
    for i in range(n):
        exact = len(below[i] - {i})
        assert got[i] == exact if exact < 256 else abs(got[i] / exact - 1) < 0.25  # four standard errors


def test_profiles_grow_with_each_extract(spark, sf01, tmp_path):
    rows = spark.read.parquet(os.path.join(sf01, "part_extracts.parquet")).withColumn("p_comment", F.lit(""))
    cut = dt.datetime(2026, 11, 20)
    profile_new(spark, rows.where(F.col("extracted_at") < F.lit(cut)), str(tmp_path))
    columns = [c for c in rows.columns if c != "extracted_at"]
    found = {(r.extracted_at, r.column_name): (r.row_count, r.null_count, r.n)
             for r in profile_new(spark, rows, str(tmp_path)).withColumn("n", F.hll_sketch_estimate("sketch")).collect()}
    times = sorted({at for at, _ in found})
    assert len(found) == len(times) * len(columns) and len(times) == rows.select("extracted_at").distinct().count()
    for at in (times[0], times[4], times[-1]):
        own = rows.where(F.col("extracted_at") <= F.lit(at))
        exact = own.agg(F.count("*"), *[f(c) for c in columns for f in (lambda c: F.count_if(F.col(c).isNull()), F.count_distinct)]).first()
        for i, c in enumerate(columns):
            got = found[at, c]
            assert got[:2] == (exact[0], exact[1 + 2 * i]) and got[2] == pytest.approx(exact[2 + 2 * i], rel=0.05)


def test_a_run_reads_only_new_extracts(spark, tmp_path):
    kind = "k int, v string, extracted_at timestamp_ntz"
    one = [(1, "a", dt.datetime(2026, 1, 1)), (2, None, dt.datetime(2026, 1, 1))]
    profile_new(spark, spark.createDataFrame(one, kind), str(tmp_path))
    # The first extract is no longer there, and its rows still count.
    later = profile_new(spark, spark.createDataFrame([(3, "a", dt.datetime(2026, 1, 2))], kind), str(tmp_path))
    last = later.where("column_name = 'v'").orderBy(F.desc("extracted_at")).select("row_count", "null_count", F.hll_sketch_estimate("sketch")).first()
    assert tuple(last) == (3, 1, 1)
    with pytest.raises(ValueError, match="older"):
        profile_new(spark, spark.createDataFrame([(3, "a", dt.datetime(2025, 1, 2))], kind), str(tmp_path))


def test_profiles_of_both_tables(spark, sf001):
    got = profile_extracts(spark, sf001)
    assert got.columns == ["table_name", "extracted_at", "column_name", "row_count", "null_count", "approx_distinct"]
    assert {r[0] for r in got.select("table_name").distinct().collect()} == {"part_extracts", "supplier_extracts"}
