"""Continuous freshness watch over a commit log read as a stream.

A streaming aggregation keeps, per model, the latest commit time converted to UTC and the
number of commits in Spark's state store, so rows may arrive in any order, late or twice: a
late row older than the stored latest changes only the count. Each micro-batch's updated
groups are written by batch id (a replayed batch overwrites its own folder), and the current
state is the newest update of each model. The query restarts from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.functions.dates import hours_between, parse_iso_utc
from tablewatch.operators.freshness import default_sla
from tablewatch.session import work_dir
from tablewatch.sources.files import path_exists
from tablewatch.sources.tables import stream_location, table_path

CHECK_AT = datetime(2026, 12, 1, 0, 0, 0)


def commit_state(commits: DataFrame) -> DataFrame:
    t = parse_iso_utc("committed_at")
    return commits.groupBy("model_name").agg(F.max(t).alias("last_updated_at"), F.count("*").alias("commits"))


def run_watch(spark: SparkSession, source_dir: str, file_glob: str, schema, state_dir: str,
              max_files_per_trigger: int | None = None) -> None:
    """Processes every commit file available under ``source_dir`` matching ``file_glob`` and
    stops; call again to pick up new files from the checkpoint."""
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    stream = spark.readStream.schema(schema).options(pathGlobFilter=file_glob, **limit).parquet(source_dir)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{state_dir}/updates/batch_id={batch_id:08d}")

    q = (commit_state(stream).writeStream.outputMode("update").foreachBatch(write_updates)
         .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    updates = spark.read.parquet(f"{state_dir}/updates")
    return updates.groupBy("model_name").agg(F.max_by(F.struct("last_updated_at", "commits"), "batch_id").alias("__s")).select(
        "model_name", "__s.last_updated_at", "__s.commits")


def with_breach(state: DataFrame, checked_at=CHECK_AT) -> DataFrame:
    at = F.lit(checked_at).cast("timestamp_ntz")
    sla = default_sla(F.col("model_name"))
    age = F.when(F.col("last_updated_at").isNotNull(), F.greatest(hours_between(F.col("last_updated_at"), at), F.lit(0.0)))
    return state.select("model_name", "last_updated_at", "commits", sla.cast("int").alias("sla_hours"),
                        age.alias("age_hours")).withColumn("is_breached", F.col("age_hours") > F.col("sla_hours"))


def stream_freshness_watch(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Freshness state per model after streaming the whole commit log; an earlier run's ``state_dir`` goes on
    from there."""
    state_dir = state_dir or work_dir(spark, "freshness-watch")
    schema = spark.read.parquet(table_path(data_dir, "table_commits")).schema
    run_watch(spark, *stream_location(spark, data_dir, "table_commits"), schema, state_dir)
    if not path_exists(spark, f"{state_dir}/updates"):
        return spark.createDataFrame([], "model_name string, last_updated_at timestamp_ntz, commits bigint, "
                                         "sla_hours int, age_hours double, is_breached boolean")
    return with_breach(current_state(spark, state_dir))


# Reference SQL (DuckDB): the watch's final state equals the catalog path of the freshness run.
STREAM_FRESHNESS_WATCH_SQL = r"""
with p as (
  select model_name, case when regexp_matches(committed_at,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
    then try_cast(committed_at as timestamptz) at time zone 'UTC' end as t
  from table_commits),
s as (select model_name, max(t) as last_updated_at, count(*) as commits from p group by model_name),
a as (select *, case when lower(model_name) like '%orders%' or lower(model_name) like '%lineitem%' then 24 else 48 end as sla_hours,
        case when last_updated_at is not null then greatest((epoch_us(timestamp '2026-12-01 00:00:00') - epoch_us(last_updated_at))
             / 3600000000.0, 0.0) end as age_hours from s)
select model_name, last_updated_at, commits, sla_hours, age_hours, age_hours > sla_hours as is_breached from a
"""
