"""Jobs over the stored quality-metric history: baselines, z-scores, alarms, latest rows,
daily trends and approximate quantiles.

The history holds one row per model per monitoring run; a row written twice carries the same
``metric_id``, so dropping repeated ids is exact. Rows are ordered within a model by
``collected_at`` and then ``metric_id``, which makes every order total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablewatch.functions.names import norm_name
from tablewatch.functions.stats import safe_rate
from tablewatch.operators.anomaly import null_scores, score_series, trailing_stats
from tablewatch.sources.tables import read_table

METRIC_ORDER = ["collected_at", "metric_id"]


def distinct_metrics(quality_metrics: DataFrame) -> DataFrame:
    """Metric rows with a non-null id, each id once."""
    return quality_metrics.where(F.col("metric_id").isNotNull()).dropDuplicates(["metric_id"])


def scored_history(quality_metrics: DataFrame, model_col: str = "model_name") -> DataFrame:
    """Every distinct metric row scored against its model's previous thirty rows."""
    return score_series(distinct_metrics(quality_metrics), [model_col], METRIC_ORDER)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quality_metrics")


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored metric row, count, mean and sample stddev of the model's previous thirty
    row counts."""
    return scored_history(_metrics(spark, data_dir)).select(
        "metric_id", "model_name", "collected_at", "row_count", "baseline_sample_count",
        "rolling_mean", "rolling_stddev")


def z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated z-score of each stored row count and its expected range."""
    return scored_history(_metrics(spark, data_dir)).select(
        "metric_id", "model_name", "collected_at", "z_score", "expected_range_low", "expected_range_high")


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided row-count alarm per stored metric row."""
    return scored_history(_metrics(spark, data_dir)).select(
        "metric_id", "model_name", "collected_at", "row_count", "is_volume_anomaly")


def null_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided alarm on the worst column's null rate per stored metric row."""
    return scored_history(_metrics(spark, data_dir)).select(
        "metric_id", "model_name", "collected_at", "max_null_rate", "max_null_baseline_mean",
        "max_null_baseline_stddev", "null_z_score", "is_null_anomaly")


SCORE_COLUMNS = ["metric_id", "model_name", "collected_at", "row_count", "baseline_sample_count",
                 "rolling_mean", "rolling_stddev", "z_score", "expected_range_low", "expected_range_high",
                 "is_volume_anomaly", "max_null_baseline_mean", "max_null_baseline_stddev", "null_z_score",
                 "is_null_anomaly"]


def latest_per_model(quality_metrics: DataFrame) -> DataFrame:
    """The newest metric row of each model (names trimmed and lower-cased, null names
    dropped), ties to the greatest metric_id, with the key null rate."""
    named = quality_metrics.withColumn("model_name", norm_name("model_name")).where(F.col("model_name").isNotNull())
    w = Window.partitionBy("model_name").orderBy(F.col("collected_at").desc(), F.col("metric_id").desc_nulls_last())
    newest = named.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return newest.select(
        "model_name", "metric_id", "collected_at", "row_count", "null_pk_count",
        safe_rate(F.col("null_pk_count"), F.col("row_count")).alias("null_pk_rate"),
        "max_null_rate", "max_null_column")


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored metric row of each model."""
    return latest_per_model(_metrics(spark, data_dir))


def scored_columns(column_metrics: DataFrame, quality_metrics: DataFrame) -> DataFrame:
    """Every stored null rate of every column scored against the thirty before it, and whether its surge is hidden: the
    monitor that watches each model's worst column raises no alarm in that run."""
    series = distinct_metrics(column_metrics).select("metric_id", "model_name", "column_name", "collected_at", "null_rate")
    n, mean, sd = "baseline_sample_count", "baseline_mean", "baseline_stddev"
    scored = trailing_stats(series, ["model_name", "column_name"], METRIC_ORDER, {"null_rate": (n, mean, sd)})
    scored = scored.withColumns(null_scores(F.col("null_rate"), F.col(n), F.col(mean), F.col(sd)))
    seen = (scored_history(quality_metrics).where("is_null_anomaly").select("model_name", "collected_at").distinct()
            .withColumn("__seen", F.lit(True)))
    hidden = F.col("is_null_anomaly") & F.col("__seen").isNull()
    return scored.join(seen, ["model_name", "collected_at"], "left").select(
        "metric_id", "model_name", "column_name", "collected_at", "null_rate", n, mean, sd, "null_z_score", "is_null_anomaly",
        hidden.alias("is_hidden"))


def quality_column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every column's null-rate history, with the surges that an always sparse column hides."""
    return scored_columns(read_table(spark, data_dir, "quality_column_metrics"), _metrics(spark, data_dir))


def daily_last_runs(quality_metrics: DataFrame) -> DataFrame:
    """Per model and calendar day, the day's number of runs and its last run's values."""
    named = distinct_metrics(quality_metrics).withColumn("model_name", norm_name("model_name"))
    last = F.max_by(F.struct("row_count", "null_pk_count"), F.struct("collected_at", "metric_id"))
    return (named.groupBy("model_name", F.to_date("collected_at").alias("day"))
            .agg(F.count("*").alias("runs"), last.alias("__last"))
            .select("model_name", "day", "runs", "__last.row_count", "__last.null_pk_count"))


def row_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per model per day from the day's last monitoring run."""
    return daily_last_runs(_metrics(spark, data_dir)).select("model_name", "day", "runs", "row_count")


def null_pk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key null rate per model per day from the day's last monitoring run."""
    return daily_last_runs(_metrics(spark, data_dir)).select(
        "model_name", "day", "null_pk_count", safe_rate(F.col("null_pk_count"), F.col("row_count")).alias("null_pk_rate"))


def approx_row_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each model's stored row counts. The
    percentile sketch is merged map-side, so no model's rows are gathered in one place;
    ``accuracy`` bounds the rank error at 1/accuracy of the model's run count."""
    named = distinct_metrics(_metrics(spark, data_dir)).withColumn("model_name", norm_name("model_name"))
    return named.groupBy("model_name").agg(
        F.count("*").alias("runs"),
        F.percentile_approx("row_count", 0.5, accuracy).cast("bigint").alias("p50_row_count"),
        F.percentile_approx("row_count", 0.95, accuracy).cast("bigint").alias("p95_row_count"),
    )


# Reference SQL (DuckDB) for the metric-history jobs.
SCORED_HISTORY_SQL = """
with d as (
  select * from quality_metrics where metric_id is not null
  qualify row_number() over (partition by metric_id order by collected_at) = 1
), b as (
  select *,
    count(row_count) over w as n, avg(row_count) over w as mean, stddev_samp(row_count) over w as sd,
    count(max_null_rate) over w as nn, avg(max_null_rate) over w as nmean, stddev_samp(max_null_rate) over w as nsd
  from d window w as (partition by model_name order by collected_at, metric_id rows between 30 preceding and 1 preceding)
), z as (
  select *, case when n >= 10 and sd > 1e-12 then (row_count - mean) / sd end as z,
            case when nn >= 10 and nsd > 1e-12 then (max_null_rate - nmean) / nsd end as nz
  from b
)
select metric_id, model_name, collected_at, row_count, max_null_rate, n::int as baseline_sample_count,
  mean as rolling_mean, sd as rolling_stddev, z as z_score,
  case when n >= 2 then mean - 2.5 * sd end as expected_range_low,
  case when n >= 2 then mean + 2.5 * sd end as expected_range_high,
  coalesce(abs(z) > 2.5, false) or coalesce(n >= 10 and sd <= 1e-12
    and abs(row_count - mean) > greatest(1e-9 * greatest(abs(row_count), abs(mean)), 1e-12), false) as is_volume_anomaly,
  nmean as max_null_baseline_mean, nsd as max_null_baseline_stddev, nz as null_z_score,
  coalesce(nz > 2.0, false) or coalesce(nn >= 10 and nsd <= 1e-12 and max_null_rate > nmean + 1e-12, false) as is_null_anomaly
from z
"""
ROLLING_BASELINE_SQL = f"""select metric_id, model_name, collected_at, row_count, baseline_sample_count, rolling_mean,
  rolling_stddev from ({SCORED_HISTORY_SQL})"""
Z_SCORE_SQL = f"""select metric_id, model_name, collected_at, z_score, expected_range_low, expected_range_high
  from ({SCORED_HISTORY_SQL})"""
VOLUME_ANOMALY_SQL = f"""select metric_id, model_name, collected_at, row_count, is_volume_anomaly from ({SCORED_HISTORY_SQL})"""
NULL_SURGE_SQL = f"""select metric_id, model_name, collected_at, max_null_rate, max_null_baseline_mean,
  max_null_baseline_stddev, null_z_score, is_null_anomaly from ({SCORED_HISTORY_SQL})"""
SCORE_METRIC_HISTORY_SQL = f"""select * exclude (max_null_rate) from ({SCORED_HISTORY_SQL})"""
LATEST_METRICS_SQL = """
select lower(trim(model_name)) as model_name, metric_id, collected_at, row_count, null_pk_count,
  case when row_count = 0 then 0.0 else null_pk_count::double / row_count end as null_pk_rate, max_null_rate, max_null_column
from quality_metrics where model_name is not null
qualify row_number() over (partition by lower(trim(model_name)) order by collected_at desc, metric_id desc nulls last) = 1
"""
DAILY_LAST_SQL = """
with d as (
  select * from quality_metrics where metric_id is not null
  qualify row_number() over (partition by metric_id order by collected_at) = 1
), n as (select lower(trim(model_name)) as model_name, collected_at::date as day, collected_at, metric_id, row_count,
                null_pk_count from d)
select model_name, day, count(*) over (partition by model_name, day) as runs, row_count, null_pk_count
from n qualify row_number() over (partition by model_name, day order by collected_at desc, metric_id desc) = 1
"""
ROW_COUNT_TREND_SQL = f"select model_name, day, runs, row_count from ({DAILY_LAST_SQL})"
NULL_PK_TREND_SQL = f"""select model_name, day, null_pk_count,
  case when row_count = 0 then 0.0 else null_pk_count::double / row_count end as null_pk_rate from ({DAILY_LAST_SQL})"""
QUALITY_COLUMN_HISTORY_SQL = f"""
with d as (
  select * from quality_column_metrics where metric_id is not null
  qualify row_number() over (partition by metric_id order by collected_at) = 1
), b as (
  select metric_id, model_name, column_name, collected_at, null_rate, (count(*) over w)::int as n, avg(null_rate) over w as mean,
    stddev_samp(null_rate) over w as sd
  from d window w as (partition by model_name, column_name order by collected_at, metric_id rows between 30 preceding and 1 preceding)
), z as (select *, case when n >= 10 and sd > 1e-12 then (null_rate - mean) / sd end as nz from b
), a as (
  select *, coalesce(nz > 2.0, false) or coalesce(n >= 10 and sd <= 1e-12 and null_rate > mean + 1e-12, false) as alarm from z)
select *, alarm and not exists (select 1 from ({SCORED_HISTORY_SQL}) s where s.is_null_anomaly and s.model_name = a.model_name
                                and s.collected_at = a.collected_at) as is_hidden
from a
"""
