"""The quality monitor and the daily observability run.

* ``collect_metrics``: profile the ten built models, score each profile against the model's
  newest thirty stored rows, link alarms to incidents and append the results.
* ``score_metric_history``: backfill scores for every stored metric row, written by run date
  in chunks so a stopped backfill resumes at the first unfinished date.
* ``incident_correlate``: attach each model's current alarm to its open incident or open a
  new HIGH one, then mark it detected.
* ``daily_observability_run``: the whole daily run in order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablewatch.functions.ids import hashed_id, hashed_uuid
from tablewatch.functions.names import norm_name
from tablewatch.functions.stats import NULL_Z, VOLUME_Z, is_flat
from tablewatch.operators import causes, lineage
from tablewatch.operators.anomaly import BASELINE_ROWS, null_scores, score_series, volume_scores
from tablewatch.operators.history import append_history
from tablewatch.operators.incidents import detect_incidents, incident_table, open_by_name, request_verdicts
from tablewatch.operators.profile import column_null_profile, profile_from_columns
from tablewatch.plans.metrics import METRIC_ORDER, SCORE_COLUMNS, distinct_metrics
from tablewatch.plans.warehouse import MODEL_KEYS, Warehouse
from tablewatch.session import work_dir
from tablewatch.sources.files import list_dirs, path_exists, read_text, write_text
from tablewatch.sources.parquet import read_staged, stage_parquet
from tablewatch.sources.tables import read_table

RUN_AT = datetime(2026, 12, 1, 0, 0, 0)

METRIC_COLUMNS = ["model_name", "collected_at", "row_count", "null_pk_count", "null_pk_rate", "max_null_rate",
                  "max_null_column", "baseline_sample_count", "rolling_mean", "rolling_stddev", "z_score",
                  "expected_range_low", "expected_range_high", "is_volume_anomaly", "max_null_baseline_mean",
                  "max_null_baseline_stddev", "null_z_score", "is_null_anomaly", "volume_incident_id",
                  "null_incident_id"]


def newest_history(quality_metrics: DataFrame, rows: int = BASELINE_ROWS) -> DataFrame:
    """Per model (names trimmed and lower-cased), the newest ``rows`` distinct metric rows by
    collected_at then metric_id. The rank filter runs as a per-partition group limit before
    the final window, so at most ``rows`` rows per model and partition are shuffled."""
    named = distinct_metrics(quality_metrics).withColumn("model_name", norm_name("model_name"))
    w = Window.partitionBy("model_name").orderBy(F.col("collected_at").desc(), F.col("metric_id").desc())
    return named.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= rows).drop("__rank")


def history_baselines(history: DataFrame) -> DataFrame:
    return history.groupBy("model_name").agg(
        F.count("row_count").cast("int").alias("baseline_sample_count"),
        F.avg(F.col("row_count").cast("double")).alias("rolling_mean"),
        F.stddev_samp(F.col("row_count").cast("double")).alias("rolling_stddev"),
        F.count("max_null_rate").cast("int").alias("__null_n"),
        F.avg("max_null_rate").alias("max_null_baseline_mean"),
        F.stddev_samp("max_null_rate").alias("max_null_baseline_stddev"))


def link_alarms(scored: DataFrame, incidents: DataFrame, at) -> DataFrame:
    """Adds volume_incident_id and null_incident_id: the open incident of that type and
    model, else a new hashed id; NULL without an alarm."""
    opened = open_by_name(incidents).toDF("__t", "__m", "__id")
    out = scored
    for kind, flag, col in [("volume_anomaly", "is_volume_anomaly", "volume_incident_id"),
                            ("null_surge", "is_null_anomaly", "null_incident_id")]:
        o = opened.where(F.col("__t") == kind).drop("__t")
        out = (out.join(o, norm_name(F.col("model_name")) == F.col("__m"), "left").drop("__m")
               .withColumn(col, F.when(F.col(flag), F.coalesce(F.col("__id"), hashed_id("INC-", F.lit(kind), "model_name", at))))
               .withColumn(f"__{col}_new", F.col(flag) & F.col("__id").isNull()).drop("__id"))
    return out


def collect_quality(spark: SparkSession, models: dict[str, DataFrame], quality_metrics: DataFrame,
                    incidents: DataFrame, out_dir: str, run_at=RUN_AT) -> DataFrame:
    """One quality run: profiles (one aggregate per model, unioned into one job), scores
    against each model's newest thirty stored rows, incident links, and the appended
    metric, column and incident tables under ``out_dir``."""
    at = F.lit(run_at).cast("timestamp_ntz")
    columns = None
    for name, df in models.items():
        c = column_null_profile(df).select(F.lit(name).alias("model_name"), "*")
        columns = c if columns is None else columns.unionByName(c)
    columns = columns.cache()
    profiles = profile_from_columns(columns, {name: MODEL_KEYS[name] for name in models})
    base = history_baselines(newest_history(quality_metrics))
    j = profiles.join(base, "model_name", "left").withColumns({
        "baseline_sample_count": F.coalesce("baseline_sample_count", F.lit(0)),
        "__null_n": F.coalesce("__null_n", F.lit(0)), "collected_at": at})
    j = j.withColumns(volume_scores(F.col("row_count").cast("double"), F.col("baseline_sample_count"),
                                    F.col("rolling_mean"), F.col("rolling_stddev")))
    j = j.withColumns(null_scores(F.col("max_null_rate"), F.col("__null_n"), F.col("max_null_baseline_mean"),
                                  F.col("max_null_baseline_stddev")))
    linked = link_alarms(j, incidents, at).withColumn("metric_id", hashed_uuid("model_name", at)).cache()
    rows = linked.select("metric_id", *METRIC_COLUMNS)
    append_history(rows, f"{out_dir}/quality_metrics", "collected_at")
    append_history(columns.join(linked.select("model_name", "metric_id"), "model_name")
                   .select("metric_id", "model_name", "column_name", F.col("null_count").cast("bigint"), "null_rate",
                           at.alias("collected_at")), f"{out_dir}/quality_column_metrics", "collected_at")
    alarms = (linked.where("is_volume_anomaly").select(F.col("volume_incident_id").alias("incident_id"),
                                                       F.lit("volume_anomaly").alias("incident_type"), "model_name",
                                                       at.alias("detected_at"), "z_score")
              .unionByName(linked.where("is_null_anomaly").select(F.col("null_incident_id").alias("incident_id"),
                                                                   F.lit("null_surge").alias("incident_type"), "model_name",
                                                                   at.alias("detected_at"), F.col("null_z_score").alias("z_score"))))
    alarms = alarms.withColumn("details", F.to_json(F.struct(F.bround("z_score", 4).alias("z_score"),
                                                             F.lit("quality_monitor").alias("detected_by"))))
    detect_incidents(incidents, alarms).write.mode("overwrite").parquet(f"{out_dir}/incidents")
    return rows.select(*METRIC_COLUMNS)


def collect_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality run over the ten built models."""
    wh = Warehouse(spark, data_dir)
    models = {name: wh.model(name) for name in MODEL_KEYS}
    incidents = incident_table(request_verdicts(read_table(spark, data_dir, "incident_events"))).persist(StorageLevel.MEMORY_AND_DISK)
    out = work_dir(spark, "quality")
    collect_quality(spark, models, read_table(spark, data_dir, "quality_metrics"), incidents, out)
    incidents.unpersist()
    return spark.read.parquet(f"{out}/quality_metrics").select(*METRIC_COLUMNS)


def _finished_dates(spark, path):
    return sorted(n.split("=", 1)[1] for n in list_dirs(spark, path) if n.startswith("run_date="))


def backfill_scores(spark: SparkSession, quality_metrics: DataFrame, out_path: str, dates_per_job: int = 31,
                    stop_after_jobs: int | None = None) -> DataFrame:
    """Scores every distinct metric row and writes the scores partitioned by run date, in
    jobs of ``dates_per_job`` dates. A date is finished when all its rows are written; from
    the first date that is not on, everything is scored again, since its rows belong to the
    baselines that follow. The earliest date whose scores are out of date is noted before anything is
    written, so a stop in between leaves no stale score. Rows without a time have no place in a series and
    get no score. A job reads all rows from its first to its last date and the
    thirty before them per model, which is exactly the history each row's baseline needs."""
    rows = (distinct_metrics(quality_metrics).where("collected_at IS NOT NULL")
            .withColumn("run_date", F.to_date("collected_at")).persist(StorageLevel.MEMORY_AND_DISK))
    dates = {str(r[0]): r[1] for r in rows.groupBy("run_date").count().orderBy("run_date").collect()}
    done = {}
    if _finished_dates(spark, out_path):
        done = {str(r[0]): r[1] for r in spark.read.parquet(out_path).groupBy("run_date").count().collect()}
    # Rows that came later change the baselines of all rows after them.
    changed = min((d for d in dates if done and d <= max(done) and done.get(d) != dates[d]), default=None)
    note = f"{out_path}/_scores_to_renew_from"
    noted = read_text(spark, note).strip() if path_exists(spark, note) else ""
    changed = min(filter(None, (changed, noted)), default=None)
    todo = [d for d in dates if d not in done or (changed and d >= changed)]
    jobs = [todo[i:i + dates_per_job] for i in range(0, len(todo), dates_per_job)]
    for n, chunk in enumerate(jobs):
        first = chunk[0]
        if changed:
            write_text(spark, note, first)
        if stop_after_jobs is not None and n >= stop_after_jobs:
            break
        inside = rows.where(F.col("run_date").between(F.lit(first).cast("date"), F.lit(chunk[-1]).cast("date")))
        w = Window.partitionBy("model_name").orderBy(F.col("collected_at").desc(), F.col("metric_id").desc())
        before = (rows.where(F.col("run_date") < F.lit(first).cast("date"))
                  .withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= BASELINE_ROWS).drop("__r"))
        scored = score_series(inside.unionByName(before), ["model_name"], METRIC_ORDER)
        (scored.where(F.col("run_date").isin(chunk)).select(*SCORE_COLUMNS, "run_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(out_path))
    else:
        if changed:
            write_text(spark, note, "")
    rows.unpersist()
    return spark.read.parquet(out_path).select(*SCORE_COLUMNS)


def score_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfilled volume and null-surge scores for every stored metric row."""
    return backfill_scores(spark, read_table(spark, data_dir, "quality_metrics"),
                           f"{work_dir(spark, 'metric-scores')}/scores")


def _evidence(kind: str) -> Column:
    """What an alarm rests on, as a JSON object that keeps null values."""
    if kind == "volume_anomaly":
        metric, mean, sd, z, threshold = "row_count", "rolling_mean", "rolling_stddev", "z_score", VOLUME_Z
        values = [F.col("row_count")]
    else:
        metric, mean, sd, z, threshold = "column_null_rate", "max_null_baseline_mean", "max_null_baseline_stddev", "null_z_score", NULL_Z
        values = [F.col("max_null_column").alias("column"), F.col("max_null_rate").alias("null_rate")]
    flat = is_flat(F.col("baseline_sample_count"), F.col(sd))
    return F.to_json(F.struct(
        F.lit("quality_collector").alias("monitor"), F.lit(metric).alias("metric"), F.col(mean).alias("rolling_mean"),
        F.col(sd).alias("rolling_stddev"), F.col(z).alias("z_score"), F.lit(threshold).alias("threshold"),
        flat.alias("zero_variance_change"), *values), {"ignoreNullFields": "false"}).alias("details")


def correlate(scored: DataFrame, incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alarms of each model's newest scored row over all spellings of its name, each attached to the open incident of its
    type and model or to a new HIGH incident, then detected at the metric's time keeping
    stored severity and z-score. Returns (links, updated incidents)."""
    w = Window.partitionBy("model_name").orderBy(F.col("collected_at").desc(), F.col("metric_id").desc())
    newest = (scored.withColumn("model_name", norm_name("model_name"))
              .withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1))
    alarms = (newest.where("is_volume_anomaly").select("model_name", "metric_id", "collected_at", "z_score",
                                                       F.lit("volume_anomaly").alias("incident_type"), _evidence("volume_anomaly"))
              .unionByName(newest.where("is_null_anomaly").select("model_name", "metric_id", "collected_at",
                                                                   F.col("null_z_score").alias("z_score"),
                                                                   F.lit("null_surge").alias("incident_type"), _evidence("null_surge"))))
    opened = open_by_name(incidents).toDF("__t", "__m", "existing_incident_id")
    links = (alarms.join(opened, (F.col("incident_type") == F.col("__t")) & (F.col("model_name") == F.col("__m")), "left")
             .drop("__t", "__m")
             .withColumn("created", F.col("existing_incident_id").isNull())
             .withColumn("incident_id", F.coalesce("existing_incident_id",
                                                   hashed_id("INC-", "incident_type", "model_name", "metric_id"))))
    detections = links.select("incident_id", "incident_type", "model_name", F.col("collected_at").alias("detected_at"), "z_score", "details")
    return (links.select("model_name", "incident_type", "metric_id", "existing_incident_id", "created", "incident_id"),
            detect_incidents(incidents, detections, created_details='{"source":"quality_collector"}'))


def correlate_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The links of the current quality alarms and the updated incident table, both as written."""
    scored = score_series(distinct_metrics(read_table(spark, data_dir, "quality_metrics")), ["model_name"], METRIC_ORDER)
    incidents = incident_table(request_verdicts(read_table(spark, data_dir, "incident_events"))).persist(StorageLevel.MEMORY_AND_DISK)
    links, updated = correlate(scored, incidents)
    out = work_dir(spark, "correlate")
    updated.write.mode("overwrite").parquet(f"{out}/incidents")
    links.write.mode("overwrite").parquet(f"{out}/links")
    incidents.unpersist()
    return spark.read.parquet(f"{out}/links"), spark.read.parquet(f"{out}/incidents")


def incident_correlate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links the current quality alarms to incidents; the updated incident table is written."""
    return correlate_tables(spark, data_dir)[0]


def update_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident table after a quality run: alarmed incidents detected with the evidence in their details, new ones
    added, all others as they were. ``existing_incident_id`` is null for the new ones."""
    links, incidents = correlate_tables(spark, data_dir)
    new = links.where("created").select("incident_id", F.lit(True).alias("__new"))
    existing = F.when(F.col("__new").isNull(), F.col("incident_id"))
    return incidents.join(new, "incident_id", "left").select(
        "incident_id", existing.alias("existing_incident_id"), "incident_type", "affected_model", "status", "severity", "injected_at",
        "detected_at", "z_score", "incident_details")


def alarm_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of each day's alarms are causes and which follow from alarms upstream."""
    alarms = (score_metric_history(spark, data_dir).where("is_volume_anomaly OR is_null_anomaly")
              .select(F.to_date("collected_at").alias("alarm_date"), "model_name"))
    manifest = lineage.newest_manifest(read_table(spark, data_dir, "manifest_nodes"))
    return causes.alarm_root_causes(alarms, lineage.lineage_nodes(manifest), lineage.lineage_edges(manifest))


STAGE_COLUMNS = ["_source", "_loaded_at", "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                 "o_orderpriority", "o_clerk", "o_shippriority", "o_comment"]


def parquet_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages the raw order table as Parquet and reads it back by column name."""
    path = stage_parquet(read_table(spark, data_dir, "raw_orders"), f"{work_dir(spark, 'stage')}/orders")
    return read_staged(spark, path, STAGE_COLUMNS)


def daily_observability_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, data tests, lineage, schema capture, quality and freshness monitoring, drift
    detection, blast-radius ranking and incident updates, in that order. Returns one row
    per step with the rows it produced; every step's output is written under one run
    folder."""
    from tablewatch.operators import lineage as lin
    from tablewatch.operators import schema as sch
    from tablewatch.plans import build, freshness, impact, schemas

    run = work_dir(spark, "daily-run")
    models = build.build_all(spark, data_dir, f"{run}/build")
    steps = [("build_models", build.build_counts(models))]
    marts = {n: models[n] for n in ["dim_customer", "dim_supplier", "dim_part", "fact_orders", "fact_lineitem"]}
    tests = build.data_tests(marts)
    tests.write.mode("overwrite").parquet(f"{run}/data_tests")
    steps.append(("run_data_tests", spark.read.parquet(f"{run}/data_tests")))
    manifest = lin.newest_manifest(read_table(spark, data_dir, "manifest_nodes"))
    lin.lineage_nodes(manifest).write.mode("overwrite").parquet(f"{run}/lineage_nodes")
    lin.lineage_edges(manifest).write.mode("overwrite").parquet(f"{run}/lineage_edges")
    steps.append(("lineage_edges", spark.read.parquet(f"{run}/lineage_edges")))
    registry = read_table(spark, data_dir, "schema_registry")
    snaps = schemas.capture_schemas(spark, data_dir, registry, registry_out=f"{run}/schema_registry")
    steps.append(("schema_baseline", snaps))
    incidents = incident_table(request_verdicts(read_table(spark, data_dir, "incident_events"))).persist(StorageLevel.MEMORY_AND_DISK)
    quality = {n: models[n] for n in MODEL_KEYS}
    metrics_rows = collect_quality(spark, quality, read_table(spark, data_dir, "quality_metrics"), incidents, f"{run}/quality")
    steps.append(("collect_metrics", metrics_rows))
    after_quality = spark.read.parquet(f"{run}/quality/incidents")
    fresh = freshness.run_freshness(spark, read_table(spark, data_dir, "table_commits"),
                                    read_table(spark, data_dir, "freshness_overrides"), after_quality, f"{run}/freshness")
    steps.append(("freshness_sla", fresh))
    full_registry = registry.unionByName(spark.read.parquet(f"{run}/schema_registry").drop("run_date"),
                                         allowMissingColumns=True)
    drift = sch.schema_drift(sch.schema_versions(full_registry))
    drift.write.mode("overwrite").parquet(f"{run}/schema_drift")
    drift = spark.read.parquet(f"{run}/schema_drift")
    steps.append(("schema_drift", drift))
    latest = spark.read.parquet(f"{run}/quality/quality_metrics").select(
        "model_name", "row_count", "null_pk_rate")
    nodes, edges = spark.read.parquet(f"{run}/lineage_nodes"), spark.read.parquet(f"{run}/lineage_edges")
    ranked = impact.rank_assets(impact.blast_radius_of(drift, nodes, edges, latest), drift)
    impact.impact_records(drift, ranked).write.mode("overwrite").parquet(f"{run}/impact_report")
    steps.append(("impact_report", spark.read.parquet(f"{run}/impact_report")))
    steps.append(("incidents", spark.read.parquet(f"{run}/freshness/incidents")))
    out = None
    for name, df in steps:
        part = df.agg(F.count("*").cast("bigint").alias("rows")).select(F.lit(name).alias("step"), "rows",
                                                                        F.lit(run).alias("run_folder"))
        out = part if out is None else out.unionByName(part)
    return out
