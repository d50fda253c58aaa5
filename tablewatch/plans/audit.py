"""How good the monitoring itself is: what each threshold would have caught, and which faults would go unnoticed now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.functions.names import norm_name
from tablewatch.functions.stats import MIN_SAMPLES
from tablewatch.operators import freshness, lineage, schema
from tablewatch.operators.anomaly import null_scores, score_series, volume_scores
from tablewatch.operators.backtest import backtest
from tablewatch.operators.incidents import incident_table, request_verdicts
from tablewatch.plans.metrics import METRIC_ORDER, distinct_metrics
from tablewatch.plans.monitoring import history_baselines, newest_history
from tablewatch.sources.tables import read_table

THRESHOLDS = [1.5, 2.0, 2.5, 3.0, 3.5, 4.0]
LOST_ROWS = 0.25    # share of a model's rows that a volume fault takes away
NULLED_ROWS = 0.30  # share of a column's values that a null surge takes away


def alarm_strengths(scored: DataFrame) -> DataFrame:
    """Every scored metric row twice, once per type of alarm, with the threshold below which it is an alarm. A change from a
    flat history is an alarm at any threshold; rows without a score never are and are left out."""
    any_threshold = F.lit(float("inf"))
    volume = F.when(F.col("z_score").isNotNull(), F.abs("z_score")).when(F.col("is_volume_anomaly"), any_threshold)
    nulls = F.when(F.col("null_z_score").isNotNull(), F.col("null_z_score")).when(F.col("is_null_anomaly"), any_threshold)
    kinds = F.explode(F.array(F.struct(F.lit("volume_anomaly").alias("incident_type"), volume.alias("strength")),
                              F.struct(F.lit("null_surge").alias("incident_type"), nulls.alias("strength"))))
    return (scored.select("model_name", F.col("collected_at").alias("at"), kinds.alias("__k"))
            .select("__k.incident_type", "model_name", "at", "__k.strength").where("strength IS NOT NULL"))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents caught and missed, and alarms without an incident, had the monitor used other thresholds."""
    metrics = distinct_metrics(read_table(spark, data_dir, "quality_metrics")).where("collected_at IS NOT NULL")
    alarms = alarm_strengths(score_series(metrics, ["model_name"], METRIC_ORDER))
    incidents = incident_table(request_verdicts(read_table(spark, data_dir, "incident_events")))
    return backtest(alarms, incidents, THRESHOLDS, ["volume_anomaly", "null_surge"])


def blind_spots(nodes: DataFrame, quality_metrics: DataFrame, versions: DataFrame, updated: DataFrame) -> DataFrame:
    """For each node and type of fault, whether the fault would raise an alarm if it struck now, and if not, why.

    The next quality run is scored with a quarter of the newest rows gone and with 30 per cent of a column nulled. A
    dropped column shows only against a baseline, and missing commits only against an earlier one. Model names are
    compared trimmed and in lower case; all spellings of a name form one series."""
    history = newest_history(quality_metrics.where("collected_at IS NOT NULL"))
    order = F.struct("collected_at", "metric_id")
    newest = history.groupBy("model_name").agg(F.count("*").alias("runs"), F.max_by("row_count", order).alias("row_count"),
                                               F.max_by("max_null_rate", order).alias("max_null_rate"))
    scored = newest.join(history_baselines(history), "model_name")
    scored = scored.withColumns(volume_scores(F.col("row_count") * (1 - LOST_ROWS), F.col("baseline_sample_count"), F.col("rolling_mean"),
                                              F.col("rolling_stddev")))
    scored = scored.withColumns(null_scores(F.greatest(F.lit(NULLED_ROWS), "max_null_rate"), F.col("__null_n"), F.col("max_null_baseline_mean"),
                                            F.col("max_null_baseline_stddev")))
    with_baseline = versions.where("baseline_at IS NOT NULL").select(norm_name("model_name").alias("model_name"), F.lit(True).alias("baseline")).distinct()
    with_time = updated.where("last_updated_at IS NOT NULL").select(norm_name("model_name").alias("model_name"), F.lit(True).alias("time")).distinct()
    known = (nodes.select("node_id", norm_name("name").alias("model_name"))
             .join(scored.select("model_name", "runs", "is_volume_anomaly", "is_null_anomaly"), "model_name", "left")
             .join(with_baseline, "model_name", "left").join(with_time, "model_name", "left"))
    faults = {"volume_anomaly": "is_volume_anomaly", "null_surge": "is_null_anomaly", "schema_drift": "baseline", "sla_breach": "time"}
    measured = (F.when(F.col("runs").isNull(), "unmeasured").when(F.col("runs") < MIN_SAMPLES, "short_history").otherwise("within_range"))
    missed = {"volume_anomaly": measured, "null_surge": measured, "schema_drift": F.lit("unmeasured"), "sla_breach": F.lit("unmeasured")}
    each = F.explode(F.array(*[F.struct(F.lit(kind).alias("incident_type"), F.coalesce(alarm, F.lit(False)).alias("is_caught"),
                                        missed[kind].alias("missed")) for kind, alarm in faults.items()]))
    return (known.select("node_id", each.alias("__f"))
            .select("node_id", "__f.incident_type", "__f.is_caught", F.when(F.col("__f.is_caught"), "caught").otherwise(F.col("__f.missed")).alias("reason")))


def monitor_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which known faults would go unnoticed in which built models, and why."""
    nodes = lineage.lineage_nodes(lineage.newest_manifest(read_table(spark, data_dir, "manifest_nodes")))
    return blind_spots(nodes, read_table(spark, data_dir, "quality_metrics"), schema.schema_versions(read_table(spark, data_dir, "schema_registry")),
                       freshness.last_updated(read_table(spark, data_dir, "table_commits")))
