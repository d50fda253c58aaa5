"""Incident timings, listing and summaries against Python computed from the incident rows,
and the fixed additive risk score on a small made-up lineage."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from support import data_root
from tablewatch.operators.incidents import incident_table, incident_timings, request_verdicts
from tablewatch.plans.incidents import list_incidents


def _ms(t):
    return int((t - datetime(1970, 1, 1)).total_seconds() * 1000) if t is not None else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def incidents(spark, request):
    events = spark.read.parquet(os.path.join(data_root(), request.param, "incident_events.parquet"))
    return incident_table(request_verdicts(events)).cache()


def test_timings_from_whole_milliseconds(incidents):
    got = {r.incident_id: r for r in incident_timings(incidents).collect()}
    for r in incidents.collect():
        inj, det, res = _ms(r.injected_at), _ms(r.detected_at), _ms(r.resolved_at)
        mttd = (det - inj) / 1000.0 if det is not None else None
        mttr = (res - det) / 1000.0 if res is not None and det is not None else None
        assert got[r.incident_id].mttd_seconds == (pytest.approx(mttd) if mttd is not None else None)
        assert got[r.incident_id].mttr_seconds == (pytest.approx(mttr) if mttr is not None else None)


@pytest.mark.parametrize("limit,status", [(100, None), (3, None), (0, None), (100, "DETECTED")])
def test_list_is_newest_first_with_limit(incidents, limit, status):
    rows = [r for r in incidents.collect() if status is None or r.status == status]
    want = [r.incident_id for r in sorted(rows, key=lambda r: (r.created_at, r.incident_id), reverse=True)][:max(limit, 1)]
    got = list_incidents(incidents, status, limit).orderBy("list_rank").collect()
    assert [r.incident_id for r in got] == want
    assert [r.list_rank for r in got] == list(range(1, len(want) + 1))
