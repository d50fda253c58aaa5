"""Replays alarms against known incidents, to choose thresholds by what they catch.

An alarm has a strength: it is raised at every threshold below it. One pass over the alarms and incidents of a model, in
order of time, answers for all thresholds at once whether an alarm falls into an incident and which alarm comes first
after an incident began. Alarms and incidents are never paired, so a model with many of both costs no more than its rows.
Each day of a model is a task of its own; what earlier and later days hold reaches it as one row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from tablewatch.functions.dates import hours_between
from tablewatch.functions.names import norm_name

NEVER = datetime(9999, 12, 31)  # the end of incidents that are not resolved


def backtest(alarms: DataFrame, incidents: DataFrame, thresholds: Sequence[float], types: Sequence[str]) -> DataFrame:
    """Per incident type and threshold: alarms, alarms outside every incident, incidents, those caught, and the mean hours
    until the first alarm of a caught one.

    ``alarms`` has ``incident_type``, ``model_name``, ``at`` and ``strength``; ``incidents`` has ``incident_type``,
    ``affected_model``, ``injected_at`` and ``resolved_at``, null while unresolved. Both ends of an incident belong to it.
    Names are compared trimmed and in lower case. An incident without a beginning is counted but never caught."""
    spark = alarms.sparkSession
    ends = F.when(F.col("injected_at").isNotNull(), F.coalesce("resolved_at", F.lit(NEVER).cast("timestamp_ntz")))
    rows = (alarms.select("incident_type", norm_name("model_name").alias("model"), "at", "strength",
                          F.lit(None).cast("timestamp_ntz").alias("ends"))
            .unionByName(incidents.select("incident_type", norm_name("affected_model").alias("model"), F.col("injected_at").alias("at"),
                                          F.lit(None).cast("double").alias("strength"), ends.alias("ends")))
            .where(F.col("incident_type").isin(*types)).withColumn("day", F.to_date("at")))

    series = ["incident_type", "model"]
    next_alarms = {f"next_{i}": F.min(F.when(F.col("strength") > t, F.col("at"))) for i, t in enumerate(thresholds)}
    days = rows.where("at IS NOT NULL").groupBy(*series, "day").agg(F.max("ends").alias("ends"), *[c.alias(n) for n, c in next_alarms.items()])
    days_before = Window.partitionBy(*series).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days_after = Window.partitionBy(*series).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    other_days = days.select(*series, "day", F.max("ends").over(days_before).alias("other_ends"),
                             *[F.min(n).over(days_after).alias(f"other_{n}") for n in next_alarms])
    # Rows of the same moment belong to each other's frames.
    until_now = Window.partitionBy(*series, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = Window.partitionBy(*series, "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = (rows.withColumns({"latest_end": F.max("ends").over(until_now), **{n: c.over(from_now) for n, c in next_alarms.items()}})
            .join(other_days, [*series, "day"], "left"))

    inside = F.coalesce(F.greatest("latest_end", "other_ends") >= F.col("at"), F.lit(False))
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    raised = (seen.where("strength IS NOT NULL").select("incident_type", "strength", inside.alias("inside"), F.explode(levels).alias("threshold"))
              .where("strength > threshold").groupBy("incident_type", "threshold")
              .agg(F.count("*").alias("alarms"), F.count_if(~F.col("inside")).alias("unmatched_alarms")))
    first = F.explode(F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.coalesce(f"next_{i}", f"other_next_{i}").alias("first"))
                                for i, t in enumerate(thresholds)]))
    hours = F.when(F.col("__f.first") <= F.col("ends"), hours_between("at", "__f.first"))
    caught = (seen.where("strength IS NULL").select("incident_type", "at", "ends", first.alias("__f"))
              .select("incident_type", "__f.threshold", hours.alias("hours")).groupBy("incident_type", "threshold")
              .agg(F.count("*").alias("incidents"), F.count("hours").alias("caught"), F.avg("hours").alias("mean_hours_to_alarm")))
    grid = spark.createDataFrame([(kind, float(t)) for kind in types for t in thresholds], "incident_type string, threshold double")
    counts = ["alarms", "unmatched_alarms", "incidents", "caught"]
    return (grid.join(raised, ["incident_type", "threshold"], "left").join(caught, ["incident_type", "threshold"], "left")
            .select("incident_type", "threshold", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "mean_hours_to_alarm"))
