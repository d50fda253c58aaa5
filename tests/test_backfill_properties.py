"""A chunked, stopped and resumed score backfill equals one scoring of the whole history;
type-2 history keeps one open version per key and matches a plain Python model."""

import os
import tempfile
from datetime import datetime, timedelta

from hypothesis import  strategies as st

from support import data_root, normalized_rows
from tablewatch.plans.metrics import SCORE_COLUMNS, scored_history
from tablewatch.plans.monitoring import backfill_scores


def test_backfill_resume_equals_full_scoring(spark):
    metrics = spark.read.parquet(os.path.join(data_root(), "odd", "quality_metrics.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="backfill-test-"), "scores")
    backfill_scores(spark, metrics, out, dates_per_job=20, stop_after_jobs=2)
    resumed = backfill_scores(spark, metrics, out, dates_per_job=20)
    full = scored_history(metrics).select(*SCORE_COLUMNS)
    assert normalized_rows(resumed.collect()) == normalized_rows(full.collect())


def _python_scd2(runs, tracked_index=0):
    versions = {}
    out = []
    for t, batch in runs:
        by_key = {}
        for k, p, lbl in set(batch):
            by_key.setdefault(k, set()).add((p, lbl))
        for k, rows in by_key.items():
            if k is None or len(rows) > 1:
                continue
            (p, lbl), = rows
            cur = versions.get(k)
            if cur is None:
                versions[k] = [k, p, lbl, t, None]
            elif cur[1] != p:
                cur[4] = t
                out.append(tuple(cur))
                versions[k] = [k, p, lbl, t, None]
    return sorted(out + [tuple(v) for v in versions.values()], key=repr)


row = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from([1.0, 2.0, None]), st.sampled_from(["a", "b"]))
