"""Thresholds replayed against incidents, faults that would go unnoticed, and columns followed downstream, each against a plain
Python version or planted cases."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tablewatch.operators.backtest import backtest
from tablewatch.plans import audit, monitoring

START = dt.datetime(2026, 5, 1)
INCIDENTS = "incident_type string, affected_model string, injected_at timestamp_ntz, resolved_at timestamp_ntz"


@pytest.mark.parametrize("seed", [1, 2])
def test_backtest_equals_a_search_of_all_pairs(spark, seed):
    pick = random.Random(seed)

    def moment():
        return START + dt.timedelta(hours=6 * pick.randrange(60))  # the same moments come up often

    kinds, models, thresholds = ["volume_anomaly", "null_surge"], ["A ", "b", "c"], [1.5, 2.5, 4.0]
    alarms = [(pick.choice(kinds), pick.choice(models), moment(), pick.choice([1.0, 1.5, 2.0, 3.0, float("inf")])) for _ in range(60)]
    incidents = [(pick.choice([*kinds, "sla_breach"]), pick.choice("abcd"), pick.choice([moment(), moment(), None]), pick.choice([None, moment()]))
                 for _ in range(25)]
    got = backtest(spark.createDataFrame(alarms, "incident_type string, model_name string, at timestamp_ntz, strength double"),
                   spark.createDataFrame(incidents, INCIDENTS), thresholds, kinds).collect()

    def match(alarm, incident):
        return (alarm[0] == incident[0] and alarm[1].strip().lower() == incident[1] and incident[2] is not None
                and incident[2] <= alarm[2] and (incident[3] is None or alarm[2] <= incident[3]))

    for row in got:
        raised = [a for a in alarms if a[0] == row.incident_type and a[3] > row.threshold]
        of_type = [i for i in incidents if i[0] == row.incident_type]
        waits = [min(hits) for i in of_type if (hits := [(a[2] - i[2]).total_seconds() / 3600 for a in raised if match(a, i)])]
        want = (len(raised), sum(not any(match(a, i) for i in of_type) for a in raised), len(of_type), len(waits))
        assert (row.alarms, row.unmatched_alarms, row.incidents, row.caught) == want
        assert row.mean_hours_to_alarm == (pytest.approx(sum(waits) / len(waits)) if waits else None)
    assert len(got) == 6 and any(r.caught for r in got)


def test_backtest_without_rows_still_lists_every_threshold(spark):
    empty = spark.createDataFrame([], "incident_type string, model_name string, at timestamp_ntz, strength double")
    rows = backtest(empty, spark.createDataFrame([], INCIDENTS), [2.0, 3.0], ["null_surge"]).collect()
    assert sorted(map(tuple, rows)) == [("null_surge", 2.0, 0, 0, 0, 0, None), ("null_surge", 3.0, 0, 0, 0, 0, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_default_thresholds_give_the_alarms_of_the_monitor(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = {(r.incident_type, r.threshold): r.alarms for r in audit.threshold_backtest(spark, data).collect()}
    flags = monitoring.score_metric_history(spark, data).agg(F.count_if("is_volume_anomaly"), F.count_if("is_null_anomaly")).first()
    assert (found["volume_anomaly", 2.5], found["null_surge", 2.0]) == tuple(flags)
    for kind in ("volume_anomaly", "null_surge"):
        counts = [found[kind, t] for t in audit.THRESHOLDS]
        assert counts == sorted(counts, reverse=True)
