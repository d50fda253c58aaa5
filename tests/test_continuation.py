"""Jobs that go on from the state an earlier call left: nothing that arrives later may be lost."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablewatch.operators.incidents import detect_incidents, open_by_name
from tablewatch.plans.monitoring import backfill_scores
from tablewatch.streaming.freshness_watch import stream_freshness_watch


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def extracts(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "supplier_extracts.parquet"))


def test_backfill_scores_rows_that_came_later_and_fills_gaps(spark, sf001, tmp_path):
    metrics = spark.read.parquet(os.path.join(sf001, "quality_metrics.parquet"))
    day = F.to_date("collected_at")
    backfill_scores(spark, metrics.where(~day.between("2026-10-01", "2026-10-05") & (F.hour("collected_at") < 7)),
                    str(tmp_path / "resumed"))
    resumed = backfill_scores(spark, metrics, str(tmp_path / "resumed"))
    assert rows(resumed) == rows(backfill_scores(spark, metrics, str(tmp_path / "whole")))


def test_a_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    commits = spark.read.parquet(os.path.join(sf001, "table_commits.parquet"))
    commits.repartition(3).write.parquet(str(tmp_path / "table_commits.parquet"))
    assert rows(stream_freshness_watch(spark, str(tmp_path))) == rows(stream_freshness_watch(spark, sf001))


def test_two_spellings_of_a_model_have_one_open_incident_and_details_are_merged(spark):
    at = dt.datetime(2026, 11, 1)
    kind = ("incident_id string, incident_type string, affected_model string, injected_at timestamp_ntz, detected_at "
            "timestamp_ntz, resolved_at timestamp_ntz, status string, severity string, z_score double, blast_radius_rank int, "
            "actual_rank int, incident_details string, created_at timestamp_ntz")
    incidents = spark.createDataFrame([
        (i, "volume_anomaly", model, when, None, None, "INJECTED", "LOW", None, None, None, '{"backup":"b1"}', when)
        for i, model, when in (("INC-1", "FACT_ORDERS", at), ("INC-2", " fact_orders", at + dt.timedelta(1)))], kind)
    assert [tuple(r) for r in open_by_name(incidents).collect()] == [("volume_anomaly", "fact_orders", "INC-2")]
    alarms = spark.createDataFrame([("INC-2", "volume_anomaly", "fact_orders", at, 4.0, '{"z_score":4.0}')],
                                   "incident_id string, incident_type string, model_name string, detected_at timestamp_ntz, "
                                   "z_score double, details string")
    found = {r.incident_id: r for r in detect_incidents(incidents, alarms).collect()}
    assert "backup" in found["INC-2"].incident_details and "z_score" in found["INC-2"].incident_details
    assert found["INC-1"].status == "INJECTED" and found["INC-2"].status == "DETECTED"
