"""Monthly order volume per priority, scored against the previous thirty months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewatch.operators.anomaly import volume_scores, with_baseline
from tablewatch.plans.warehouse import Warehouse


def monthly_volume_scores(fact_orders: DataFrame) -> DataFrame:
    """Counts orders by priority (as stored; NULL is a group) and month (NULL dates dropped),
    then scores each group against the previous up to thirty groups of its priority.

    The count is a partial-then-final aggregate, so the shuffle carries one row per
    (partition, priority, month) rather than one per order; the window then sorts only the
    small aggregate."""
    counts = (fact_orders.where(F.col("order_date").isNotNull())
              .groupBy("order_priority", F.trunc("order_date", "month").alias("month"))
              .agg(F.count("*").alias("order_count")))
    scored = with_baseline(counts, "order_count", ["order_priority"], ["month"],
                           "baseline_count", "rolling_mean", "rolling_stddev")
    s = volume_scores(F.col("order_count").cast("double"), F.col("baseline_count"),
                      F.col("rolling_mean"), F.col("rolling_stddev"))
    return scored.select(
        "order_priority", "month", "order_count", "baseline_count", "rolling_mean", "rolling_stddev",
        s["z_score"].alias("z_score"), s["expected_range_low"].alias("expected_low"),
        s["expected_range_high"].alias("expected_high"), s["is_volume_anomaly"].alias("is_anomaly"))


def monthly_order_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which months had abnormal order volume per priority."""
    return monthly_volume_scores(Warehouse(spark, data_dir).fact_orders())


# Reference SQL (DuckDB) for the monthly volume scores.
MONTHLY_ORDER_VOLUME_SQL = """
with fact as (
  select o.o_orderpriority as order_priority, o.o_orderdate as order_date
  from src_orders o join src_customer c on o.o_custkey = c.c_custkey
), g as (
  select order_priority, date_trunc('month', order_date)::date as month, count(*) as order_count
  from fact where order_date is not null group by all
), b as (
  select *,
    count(order_count) over w as n,
    avg(order_count) over w as mean,
    stddev_samp(order_count) over w as sd
  from g window w as (partition by order_priority order by month rows between 30 preceding and 1 preceding)
)
select order_priority, month, order_count, n::int as baseline_count, mean as rolling_mean, sd as rolling_stddev,
  case when n >= 10 and sd > 1e-12 then (order_count - mean) / sd end as z_score,
  case when n >= 2 then mean - 2.5 * sd end as expected_low,
  case when n >= 2 then mean + 2.5 * sd end as expected_high,
  coalesce(abs(case when n >= 10 and sd > 1e-12 then (order_count - mean) / sd end) > 2.5, false)
    or coalesce(n >= 10 and sd <= 1e-12
                and abs(order_count - mean) > greatest(1e-9 * greatest(abs(order_count), abs(mean)), 1e-12), false)
    as is_anomaly
from b
"""
