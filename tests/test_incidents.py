"""Incident replay against a sequential Python replay of the same request log."""

import json
import os

import pytest

from support import data_root
from tablewatch.operators.incidents import INCIDENT_TYPES, SEVERITIES, incident_table, request_verdicts
from tablewatch.functions.json import json_object, merge_objects, object_text

WS = " \t\n\r\x0b\x0c"


def _replay(rows):
    seen, events = set(), []
    for r in rows:
        if r["event_id"] not in seen:
            seen.add(r["event_id"])
            events.append(r)
    events.sort(key=lambda r: (r["event_at"], r["event_id"]))
    state, verdicts = {}, {}
    for e in events:
        iid, act = e["incident_id"], e["action"]
        inc = state.get(iid)
        sev = e["severity"].strip(WS).upper() if e["severity"] is not None else None
        if act == "create":
            typ = e["incident_type"].strip(WS).lower() if e["incident_type"] is not None else None
            model = e["affected_model"].strip(WS) if e["affected_model"] is not None else None
            if typ not in INCIDENT_TYPES:
                verdicts[e["event_id"]] = "invalid_type"
            elif sev not in SEVERITIES:
                verdicts[e["event_id"]] = "invalid_severity"
            elif not model:
                verdicts[e["event_id"]] = "missing_model"
            elif inc is not None:
                verdicts[e["event_id"]] = "duplicate_id"
            else:
                verdicts[e["event_id"]] = None
                state[iid] = {"status": "INJECTED", "type": typ, "sev": sev, "detected_at": None, "resolved_at": None,
                              "actual_rank": None}
        elif act == "detect":
            if inc is None:
                verdicts[e["event_id"]] = "unknown_incident"
            elif inc["status"] != "INJECTED":
                verdicts[e["event_id"]] = "already_detected"
            elif e["severity"] is not None and sev not in SEVERITIES:
                verdicts[e["event_id"]] = "invalid_severity"
            else:
                verdicts[e["event_id"]] = None
                inc.update(status="DETECTED", detected_at=e["event_at"], sev=sev or inc["sev"])
        elif act == "resolve":
            if inc is None:
                verdicts[e["event_id"]] = "unknown_incident"
            elif inc["status"] == "INJECTED":
                verdicts[e["event_id"]] = "not_detected"
            elif inc["status"] == "RESOLVED":
                verdicts[e["event_id"]] = "already_resolved"
            else:
                verdicts[e["event_id"]] = None
                inc.update(status="RESOLVED", resolved_at=e["event_at"])
        elif act == "rank":
            if inc is None:
                verdicts[e["event_id"]] = "unknown_incident"
            elif e["actual_rank"] is None or e["actual_rank"] < 1:
                verdicts[e["event_id"]] = "invalid_rank"
            else:
                verdicts[e["event_id"]] = None
                inc["actual_rank"] = e["actual_rank"]
        else:
            verdicts[e["event_id"]] = "unknown_action"
    return state, verdicts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_sequential(spark, folder):
    events = spark.read.parquet(os.path.join(data_root(), folder, "incident_events.parquet"))
    state, verdicts = _replay([r.asDict() for r in events.collect()])
    j = request_verdicts(events)
    got = {r.event_id: r.reason for r in j.select("event_id", "reason").collect()}
    assert got == verdicts
    inc = {r.incident_id: r for r in incident_table(j).collect()}
    assert set(inc) == set(state)
    for iid, s in state.items():
        r = inc[iid]
        assert (r.status, r.incident_type, r.severity, r.detected_at, r.resolved_at, r.actual_rank) == (
            s["status"], s["type"], s["sev"], s["detected_at"], s["resolved_at"], s["actual_rank"])


def test_shallow_merge_example(spark):
    df = spark.createDataFrame([('{"a":1,"k":2}', '{"a":null,"c":"z"}'), ("[1]", "not json")], "o string, n string")
    got = [r[0] for r in df.select(object_text(merge_objects(json_object("o"), json_object("n")))).collect()]
    assert json.loads(got[0]) == {"a": None, "c": "z", "k": 2}
    assert json.loads(got[1]) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backlog_matches_python(spark, folder):
    from datetime import datetime

    from tablewatch.plans.incidents import backlog

    events = spark.read.parquet(os.path.join(data_root(), folder, "incident_events.parquet"))
    inc = incident_table(request_verdicts(events))
    at = datetime(2026, 12, 1)
    want = {}
    for r in inc.collect():
        if r.status == "RESOLVED":
            continue
        k = (r.incident_type, r.severity, r.status)
        want.setdefault(k, []).append(r.injected_at)
    got = {(r.incident_type, r.severity, r.status): r for r in backlog(inc, at).collect()}
    assert set(got) == set(want)
    for k, times in want.items():
        ages = [(at - t).total_seconds() / 3600 for t in times]
        assert got[k].open_incidents == len(times) and got[k].oldest_injected_at == min(times)
        assert got[k].max_age_hours == pytest.approx(max(ages)) and got[k].mean_age_hours == pytest.approx(sum(ages) / len(ages))
