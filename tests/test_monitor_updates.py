"""What a quality run stores about its alarms, backfills that stop, published views and counted keys."""

import datetime as dt
import json

import pytest

from tablewatch.plans import build, monitoring
from tablewatch.plans.warehouse import CUSTOMER_COLUMNS, SUPPLIER_COLUMNS, stage_suppliers

METRICS = "metric_id string, model_name string, collected_at timestamp_ntz, row_count bigint, max_null_rate double, max_null_column string"
INCIDENTS = ("incident_id string, incident_type string, affected_model string, injected_at timestamp_ntz, detected_at timestamp_ntz, resolved_at "
             "timestamp_ntz, status string, severity string, z_score double, blast_radius_rank int, actual_rank int, incident_details string, "
             "created_at timestamp_ntz")
START = dt.datetime(2026, 6, 1)


def history(model, counts, rates, every=1):
    return [(f"{model}-{i:03}", model, START + dt.timedelta(i * every), n, rate, "c") for i, (n, rate) in enumerate(zip(counts, rates))]


def test_alarms_carry_their_evidence_into_stored_details(spark):
    rows = (history("flat", [100] * 12 + [90], [0.0] * 13) + history("Nulls", [100 + i % 2 for i in range(13)], [0.1, 0.2] * 6 + [0.9])
            + history("calm", [100] * 13, [0.0] * 13))
    stored = [("INC-1", "volume_anomaly", "FLAT ", START, None, None, "INJECTED", "LOW", None, None, None, '{"backup":"b","metric":"old"}', START),
              ("INC-2", "null_surge", "calm", START, None, None, "INJECTED", "LOW", None, None, None, '{"kept":1}', START)]
    scored = monitoring.score_series(spark.createDataFrame(rows, METRICS), ["model_name"], ["collected_at", "metric_id"])
    _, updated = monitoring.correlate(scored, spark.createDataFrame(stored, INCIDENTS))
    found = {(r.incident_type, r.affected_model): r for r in updated.collect()}
    assert len(found) == 3
    flat, nulls, calm = (found[k] for k in (("volume_anomaly", "FLAT "), ("null_surge", "nulls"), ("null_surge", "calm")))
    end = START + dt.timedelta(12)
    assert (flat.incident_id, flat.status, flat.severity, flat.detected_at, flat.z_score) == ("INC-1", "DETECTED", "LOW", end, None)
    assert json.loads(flat.incident_details) == {
        "backup": "b", "monitor": "quality_collector", "metric": "row_count", "rolling_mean": 100, "rolling_stddev": 0, "z_score": None,
        "threshold": 2.5, "zero_variance_change": True, "row_count": 90}
    details = json.loads(nulls.incident_details)
    assert (nulls.status, nulls.severity, nulls.injected_at, nulls.detected_at) == ("DETECTED", "HIGH", end, end)
    assert details.pop("z_score") == pytest.approx(nulls.z_score) and details.pop("rolling_stddev") == pytest.approx(0.0522, abs=1e-3)
    assert details.pop("rolling_mean") == pytest.approx(0.15)
    assert details == {"source": "quality_collector", "monitor": "quality_collector", "metric": "column_null_rate", "threshold": 2.0,
                       "zero_variance_change": False, "column": "c", "null_rate": 0.9}
    assert calm.status == "INJECTED" and json.loads(calm.incident_details) == {"kept": 1}


def test_a_stopped_backfill_leaves_no_stale_score(spark, tmp_path):
    rows = history("sparse", range(100, 140), [0.0] * 40, every=10) + history("daily", [5] * 200, [0.0] * 200)
    early = spark.createDataFrame(rows[:3] + rows[4:], METRICS)
    whole = spark.createDataFrame(rows + [("lost", "daily", None, 1, 0.0, "c")], METRICS)
    path = str(tmp_path / "resumed")
    monitoring.backfill_scores(spark, early, path, dates_per_job=60)
    for _ in range(3):  # a late row, and a stop after each job
        monitoring.backfill_scores(spark, whole, path, dates_per_job=60, stop_after_jobs=1)
    resumed = monitoring.backfill_scores(spark, whole, path, dates_per_job=60)
    at_once = monitoring.backfill_scores(spark, whole, str(tmp_path / "whole"), dates_per_job=1000)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, at_once.collect())) and at_once.count() == 240


def test_published_views_follow_their_source(spark, tmp_path):
    customers = spark.createDataFrame([(1, "a", "x", 1, "p", 1.0, "S", None)], ", ".join(f"{old} string" for old, _ in CUSTOMER_COLUMNS)
                                      .replace("c_custkey string", "c_custkey long").replace("c_nationkey string", "c_nationkey int")
                                      .replace("c_acctbal string", "c_acctbal double"))
    path = str(tmp_path / "customers")
    customers.write.parquet(path)
    view = build.publish_view(spark, "followed_customers", build.staging_sql(path, CUSTOMER_COLUMNS))
    assert view.columns == [new for _, new in CUSTOMER_COLUMNS] and view.count() == 1
    customers.write.mode("append").parquet(path)
    assert spark.table("followed_customers").count() == 2


def test_the_supplier_view_holds_the_current_rows(spark, sf001):
    extracts = f"{sf001}/supplier_extracts.parquet"
    view = build.publish_view(spark, "current_suppliers", build.staging_sql(extracts, SUPPLIER_COLUMNS, "s_suppkey"))
    want = stage_suppliers(spark.read.parquet(extracts))
    assert sorted(map(str, view.collect())) == sorted(map(str, want.collect()))
