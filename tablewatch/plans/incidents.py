"""Incident jobs over the request log: the replayed incident table, per-request verdicts,
open incidents, timings, listings and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablewatch.operators import incidents as ops
from tablewatch.session import work_dir
from tablewatch.sources.tables import read_table


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.request_verdicts(read_table(spark, data_dir, "incident_events"))


def incidents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.incident_table(verdicts(spark, data_dir))


def apply_incident_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replays the request log into the incident table; rejected requests and their reasons
    are written beside the new table."""
    out = out_dir or work_dir(spark, "incidents")
    j = verdicts(spark, data_dir)
    ops.rejected_events(j).write.mode("overwrite").parquet(f"{out}/rejected_events")
    ops.incident_table(j).write.mode("overwrite").parquet(f"{out}/incidents")
    return spark.read.parquet(f"{out}/incidents")


def incident_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every create request, with normalised type and severity when accepted."""
    j = ops.outcomes(verdicts(spark, data_dir), "create")
    return j.select("event_id", "incident_id", "accepted", "reason",
                    F.when(F.col("accepted"), F.col("__type")).alias("incident_type"),
                    F.when(F.col("accepted"), F.col("__sev")).alias("severity"),
                    F.when(F.col("accepted"), F.lit("INJECTED")).alias("status"))


def incident_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every detect request."""
    return ops.outcomes(verdicts(spark, data_dir), "detect").select("event_id", "incident_id", "accepted", "reason")


def incident_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every resolve request."""
    return ops.outcomes(verdicts(spark, data_dir), "resolve").select("event_id", "incident_id", "accepted", "reason")


def incident_actual_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every hand-verified rank request."""
    return ops.outcomes(verdicts(spark, data_dir), "rank").select("event_id", "incident_id", "actual_rank", "accepted", "reason")


def incident_merge_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident's details: its create details merged with its accepted detect's."""
    return incidents_of(spark, data_dir).select("incident_id", F.col("incident_details").alias("details"))


def incident_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest undetected incident of each type and model."""
    return ops.open_incidents(incidents_of(spark, data_dir))


def incident_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with time to detect and to resolve in seconds."""
    return ops.incident_timings(incidents_of(spark, data_dir))


def list_incidents(incidents: DataFrame, status: str | None = None, limit: int = 100) -> DataFrame:
    """The newest incidents (created_at, then incident_id, descending), optionally of one
    status; a limit below 1 counts as 1. The limit is a top-k merged across partitions,
    so only ``limit`` rows ever reach one task."""
    n = max(int(limit), 1)
    rows = incidents if status is None else incidents.where(F.col("status") == status)
    top = ops.timed(rows).orderBy(F.col("created_at").desc(), F.col("incident_id").desc()).limit(n)
    w = Window.orderBy(F.col("created_at").desc(), F.col("incident_id").desc())
    return top.select(
        F.row_number().over(w).cast("int").alias("list_rank"), "incident_id", "status", "created_at",
        "mttd_seconds", "mttr_seconds",
        F.to_json(F.struct(*[F.col(c) for c in ops.INCIDENT_COLUMNS], "mttd_seconds", "mttr_seconds")).alias("incident_json"))


def incident_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred newest incidents."""
    return list_incidents(incidents_of(spark, data_dir))


def incident_mttd_mttr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts and mean times to detect and resolve per type and severity."""
    return ops.timed(incidents_of(spark, data_dir)).groupBy("incident_type", "severity").agg(
        F.count("*").alias("incidents"), F.count("mttd_seconds").alias("detected"),
        F.count("mttr_seconds").alias("resolved"), F.avg("mttd_seconds").alias("mean_mttd_seconds"),
        F.avg("mttr_seconds").alias("mean_mttr_seconds"), F.max("mttr_seconds").alias("max_mttr_seconds"))


def ranking_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well predicted blast-radius ranks matched hand-verified ranks, per type."""
    inc = incidents_of(spark, data_dir).where(F.col("blast_radius_rank").isNotNull() & F.col("actual_rank").isNotNull())
    diff = F.abs(F.col("blast_radius_rank") - F.col("actual_rank"))
    return inc.groupBy("incident_type").agg(
        F.count("*").alias("compared"), F.count_if(diff == 0).alias("exact"),
        F.count_if(diff <= 1).alias("within_one"), F.avg(diff.cast("double")).alias("mean_abs_error"))


def backlog(incidents: DataFrame, checked_at) -> DataFrame:
    """Unresolved incidents (INJECTED or DETECTED) per type, severity and status, with the
    oldest injection time and the greatest and mean age in hours at ``checked_at``."""
    from tablewatch.functions.dates import hours_between

    at = F.lit(checked_at).cast("timestamp_ntz")
    age = hours_between(F.col("injected_at"), at)
    return (incidents.where(F.col("status") != "RESOLVED")
            .groupBy("incident_type", "severity", "status")
            .agg(F.count("*").alias("open_incidents"), F.min("injected_at").alias("oldest_injected_at"),
                 F.max(age).alias("max_age_hours"), F.avg(age).alias("mean_age_hours")))


def incident_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved incidents per type, severity and status with their ages at the run time."""
    from datetime import datetime

    return backlog(incidents_of(spark, data_dir), datetime(2026, 12, 1, 0, 0, 0))
