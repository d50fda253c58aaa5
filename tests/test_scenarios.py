"""The five fault scenarios, each planted on the smallest tables, must trip its detector."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from support import data_root
from tablewatch.plans.monitoring import collect_quality
from tablewatch.plans.warehouse import Warehouse

RUN = datetime(2026, 12, 1)


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, os.path.join(data_root(), "sf0.001"))


def _incidents(spark):
    return spark.createDataFrame([], "incident_id string, incident_type string, affected_model string, "
                                     "injected_at timestamp_ntz, detected_at timestamp_ntz, resolved_at timestamp_ntz, "
                                     "status string, severity string, z_score double, blast_radius_rank int, "
                                     "actual_rank int, incident_details string, created_at timestamp_ntz")


def _history(spark, model, counts, rates):
    rows = [(f"m{i}", model, RUN - timedelta(days=len(counts) - i), int(c), 0, float(r), "x")
            for i, (c, r) in enumerate(zip(counts, rates))]
    return spark.createDataFrame(rows, "metric_id string, model_name string, collected_at timestamp_ntz, row_count bigint, "
                                       "null_pk_count bigint, max_null_rate double, max_null_column string")


def test_null_surge_alarms_on_customer_key(spark, wh, tmp_path):
    orders = wh.fact_orders()
    n = orders.count()
    history = _history(spark, "fact_orders", [n] * 10, [0.0] * 10)
    surged = orders.withColumn("customer_key", F.when(F.col("order_key") % 3 == 0, None).otherwise(F.col("customer_key")))
    out = collect_quality(spark, {"fact_orders": surged}, history, _incidents(spark), str(tmp_path)).first()
    assert out.is_null_anomaly and out.max_null_column == "customer_key" and not out.is_volume_anomaly
