"""Streaming monitors fed out of order, with repeats and a restart, equal the batch jobs."""

import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window, functions as F

from support import assert_same, data_root, duckdb_rows
from tablewatch.plans.metrics import scored_history
from tablewatch.streaming.freshness_watch import CHECK_AT
from tablewatch.streaming.silence_alarms import STREAM_SILENCE_ALARMS_SQL, current_alarms, start_watch
from tablewatch.streaming.volume_alerts import alerts_of, current_alerts, run_alerts


def _split(spark, df, folder, parts, order_col):
    """Writes ``df`` as ``parts`` files, newest rows first, with one slice written twice."""
    ranked = df.withColumn("__b", F.ntile(parts).over(Window.orderBy(F.col(order_col).desc())))
    paths = []
    for b in range(1, parts + 1):
        path = os.path.join(folder, f"part{b:02d}")
        ranked.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(path)
        paths.append(path)
    ranked.where(F.col("__b") == 2).drop("__b").coalesce(1).write.parquet(os.path.join(folder, f"part{parts + 1:02d}"))
    return paths


def test_volume_alerts_equal_batch_after_restart(spark):
    metrics = spark.read.parquet(os.path.join(data_root(), "odd", "quality_metrics.parquet"))
    base = tempfile.mkdtemp(prefix="alerts-test-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    _split(spark, metrics, os.path.join(base, "staged"), 3, "collected_at")
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(base, "staged")) for f in fs if f.endswith(".parquet"))
    state = os.path.join(base, "state")
    for i, f in enumerate(files):
        os.link(f, os.path.join(src, f"m{i:02d}.parquet"))
        if i == 1:
            run_alerts(spark, src, "*.parquet", metrics.schema, state)
    run_alerts(spark, src, "*.parquet", metrics.schema, state)
    got = {tuple(r) for r in current_alerts(spark, state).collect()}
    want = {tuple(r) for r in alerts_of(scored_history(metrics)).collect()}
    assert got == want and len(want) > 0


def test_silence_alarms_follow_late_commits_over_restarts(spark):
    commits = spark.read.parquet(os.path.join(data_root(), "odd", "table_commits.parquet"))
    base = tempfile.mkdtemp(prefix="silence-test-")
    src, state = os.path.join(base, "src"), os.path.join(base, "state")
    for part in range(3):
        commits.where(F.abs(F.hash("committed_at")) % 3 == part).coalesce(1).write.mode("append").parquet(src)
        start_watch(spark, src, "*.parquet", commits.schema, state, every=None, now=CHECK_AT).awaitTermination()
    got = current_alarms(spark, state).where(F.col("breached_at") < F.lit(CHECK_AT).cast("timestamp_ntz"))
    assert_same(got, duckdb_rows(os.path.join(data_root(), "odd"), STREAM_SILENCE_ALARMS_SQL, ["table_commits"]))


def test_silence_raises_an_alarm_without_another_commit(spark):
    base = tempfile.mkdtemp(prefix="silence-timer-test-")
    src, state = os.path.join(base, "src"), os.path.join(base, "state")
    last = datetime.now(timezone.utc) - timedelta(hours=24) + timedelta(seconds=25)
    spark.createDataFrame([("fact_orders", last.strftime("%Y-%m-%dT%H:%M:%SZ"))], "model_name string, committed_at string").write.parquet(src)
    query = start_watch(spark, src, "*.parquet", spark.read.parquet(src).schema, state, every="1 second")
    try:
        seen, end = [], time.time() + 90
        while time.time() < end and not (seen and seen[-1]):
            time.sleep(1)
            if query.recentProgress and any(p.numInputRows for p in query.recentProgress):
                seen.append(current_alarms(spark, state).count())
        assert seen[0] == 0 and seen[-1] == 1
    finally:
        query.stop()
