"""Volume and null-surge alerts raised as metric rows arrive as a stream.

Rows may arrive late, out of ``collected_at`` order and twice, and a late row changes the
baseline of every later row of its model. So each micro-batch appends its rows to a history
kept under the state folder (by batch id, so a replayed batch rewrites only itself). For
each model it touched, rows from the batch's earliest arrival on are rescored, with the
thirty stored rows before that point as their baseline, and the model's earlier alerts
before that point are kept; the result is written as the model's alerts for that batch.
The current alerts of a model are those of the newest batch that touched it, which equals
scoring the whole history at once, whatever the arrival order, while a batch rescores only
the tail its rows can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablewatch.operators.anomaly import BASELINE_ROWS, score_series
from tablewatch.plans.metrics import METRIC_ORDER, distinct_metrics
from tablewatch.session import work_dir
from tablewatch.sources.files import path_exists
from tablewatch.sources.tables import stream_location, table_path

ALERT_SCHEMA = "metric_id string, model_name string, collected_at timestamp_ntz, alert_type string, z_score double"


def alerts_of(scored: DataFrame) -> DataFrame:
    vol = scored.where("is_volume_anomaly").select("metric_id", "model_name", "collected_at",
                                                   F.lit("volume_anomaly").alias("alert_type"), "z_score")
    nul = scored.where("is_null_anomaly").select("metric_id", "model_name", "collected_at",
                                                 F.lit("null_surge").alias("alert_type"), F.col("null_z_score").alias("z_score"))
    return vol.unionByName(nul)


def run_alerts(spark: SparkSession, source_dir: str, file_glob: str, schema, state_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    stream = spark.readStream.schema(schema).options(pathGlobFilter=file_glob, **limit).parquet(source_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("metric_id").isNotNull())
        rows.write.mode("overwrite").parquet(f"{state_dir}/history/batch_id={batch_id:08d}")
        arrived = spark.read.parquet(f"{state_dir}/history/batch_id={batch_id:08d}")
        starts = arrived.groupBy("model_name").agg(F.min(F.struct("collected_at", "metric_id")).alias("__start"))
        starts.select("model_name").write.mode("overwrite").parquet(f"{state_dir}/touched/batch_id={batch_id:08d}")
        history = (spark.read.parquet(f"{state_dir}/history").where(F.col("batch_id") <= batch_id).drop("batch_id")
                   .join(starts, "model_name", "inner"))
        history = distinct_metrics(history).withColumn("__pos", F.struct("collected_at", "metric_id"))
        tail = history.where(F.col("__pos") >= F.col("__start"))
        w = Window.partitionBy("model_name").orderBy(F.col("__pos").desc())
        before = (history.where(F.col("__pos") < F.col("__start"))
                  .withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= BASELINE_ROWS).drop("__r"))
        scored = score_series(tail.unionByName(before), ["model_name"], METRIC_ORDER)
        fresh = alerts_of(scored.where(F.col("__pos") >= F.col("__start")))
        kept = (previous_alerts(spark, state_dir, batch_id).join(starts, "model_name", "inner")
                .where(F.struct("collected_at", "metric_id") < F.col("__start")).select(*fresh.columns))
        kept.unionByName(fresh).write.mode("overwrite").parquet(f"{state_dir}/alerts/batch_id={batch_id:08d}")

    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def previous_alerts(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Current alerts of every model as of the batches before ``batch_id``."""
    if batch_id == 0 or not path_exists(spark, f"{state_dir}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    touched = spark.read.parquet(f"{state_dir}/touched").where(F.col("batch_id") < batch_id)
    newest = touched.groupBy("model_name").agg(F.max("batch_id").alias("batch_id"))
    alerts = spark.read.schema(ALERT_SCHEMA + ", batch_id int").parquet(f"{state_dir}/alerts").where(F.col("batch_id") < batch_id)
    return alerts.join(newest, ["model_name", "batch_id"], "inner").select("metric_id", "model_name", "collected_at",
                                                                           "alert_type", "z_score")


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    touched = spark.read.parquet(f"{state_dir}/touched")
    newest = touched.groupBy("model_name").agg(F.max("batch_id").alias("batch_id"))
    if not path_exists(spark, f"{state_dir}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    alerts = spark.read.schema(ALERT_SCHEMA + ", batch_id int").parquet(f"{state_dir}/alerts")
    return alerts.join(newest, ["model_name", "batch_id"], "inner").select("metric_id", "model_name", "collected_at",
                                                                           "alert_type", "z_score")


def stream_volume_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Alerts per metric row after streaming the whole metric history; an earlier run's ``state_dir`` goes on
    from there."""
    state_dir = state_dir or work_dir(spark, "volume-alerts")
    schema = spark.read.parquet(table_path(data_dir, "quality_metrics")).schema
    run_alerts(spark, *stream_location(spark, data_dir, "quality_metrics"), schema, state_dir)
    if not path_exists(spark, f"{state_dir}/touched"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return current_alerts(spark, state_dir)
