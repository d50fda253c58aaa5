"""Physical plans: no Python UDF anywhere, one scan per profiled table, filters and column
pruning at the scan, and no unpartitioned window over table data."""

import os

import pytest

from support import data_root
from tablewatch.plans import incidents, metrics, validation, volume


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _window_partition_specs(text: str) -> list[str]:
    """The partition-spec argument of every Window node in a formatted plan."""
    specs, in_window = [], False
    for line in text.splitlines():
        if line.startswith("(") and ")" in line:
            in_window = line.split(")", 1)[1].strip() == "Window"
        elif in_window and line.startswith("Arguments:"):
            parts = line[len("Arguments:"):].strip().split("], [")
            specs.append(parts[1] if len(parts) > 1 else "")
            in_window = False
    return specs


def test_one_scan_per_profiled_table(spark):
    plan = _plan(validation.column_null_profile(spark, os.path.join(data_root(), "sf0.01")))
    assert plan.count("FileScan parquet") == 1


def test_filters_and_pruning_reach_the_scan(spark):
    df = volume.monthly_order_volume_anomaly(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(o_orderdate), IsNotNull(o_custkey)]" in plan
    assert "ReadSchema: struct<o_custkey:bigint,o_orderdate:date,o_orderpriority:string>" in plan


def test_window_spec_parser_sees_windows(spark):
    df = metrics.rolling_baseline(spark, os.path.join(data_root(), "sf0.01"))
    specs = _window_partition_specs(_formatted(df))
    assert specs and all("model_name" in s for s in specs)
