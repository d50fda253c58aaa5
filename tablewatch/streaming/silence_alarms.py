"""Alarms for tables that fall silent, from a commit log read as a stream.

A model is silent from each commit to its next one. Per model, the state holds the spans in which no silence lasted
longer than its SLA, so it grows with the alarms and not with the commits. A late commit extends, joins or adds a
span, and what that changes about earlier alarms is written as a correction. A timer per model raises the alarm when
the SLA runs out, whether or not anything is committed. State and timers go on from the checkpoint after a restart.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablewatch.functions.dates import EPOCH_NTZ, epoch_micros, parse_iso_utc
from tablewatch.operators.freshness import default_sla
from tablewatch.session import work_dir
from tablewatch.sources.files import path_exists
from tablewatch.sources.tables import stream_location, table_path
from tablewatch.streaming.freshness_watch import CHECK_AT

HOUR = 3_600_000_000
SPANS = "model_name string, sla_hours int, first bigint, last bigint"
STATE = "first array<bigint>, last array<bigint>, sla_hours int, checked_at bigint, revision bigint"
CHANGES = "model_name string, silent_since bigint, sla_hours int, ended_at bigint, withdrawn boolean, revision bigint"


def join_spans(first: np.ndarray, last: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Joins spans that are at most ``gap`` apart; the result is in order."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    starts = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1] + gap]))
    return first[starts], reach[np.append(starts[1:], len(first)) - 1]


def _spans_of_batch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Commits joined to spans before they are shuffled, so that a busy model sends few rows."""
    for batch in batches:
        for (model, sla), rows in batch.groupby(["model_name", "sla_hours"], dropna=False):
            at = rows["at"].to_numpy()
            first, last = join_spans(at, at, int(sla) * HOUR)
            yield pd.DataFrame({"model_name": None if pd.isna(model) else model, "sla_hours": sla, "first": first, "last": last})


def _alarms(first: list[int], last: list[int], sla_hours: int, now: int) -> dict[int, int | None]:
    """Start and end of every silence whose SLA ran out before ``now``."""
    return {since: end for since, end in zip(last, [*first[1:], None]) if since + sla_hours * HOUR < now}


def _follow_model(clock_shift: int) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def follow(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old_first, old_last, sla, checked_at, revision = state.get if state.exists else ([], [], 0, 0, 0)
        first, last = np.array(old_first, dtype=np.int64), np.array(old_last, dtype=np.int64)
        for batch in batches:
            if len(batch):
                sla = int(batch["sla_hours"].iloc[0])
                first, last = join_spans(np.concatenate([first, batch["first"]]), np.concatenate([last, batch["last"]]), sla * HOUR)
        first, last = first.tolist(), last.tolist()
        now = max(checked_at, state.getCurrentProcessingTimeMs() * 1000 + clock_shift)
        before, after = _alarms(old_first, old_last, sla, checked_at), _alarms(first, last, sla, now)
        changed = [s for s in after if s not in before or before[s] != after[s]]
        gone = [s for s in before if s not in after]
        state.update((first, last, sla, now, revision + 1))
        due = [since + sla * HOUR for since in last if since + sla * HOUR >= now]
        if due:
            state.setTimeoutDuration((min(due) - now) // 1000 + 1)
        if changed or gone:
            yield pd.DataFrame({
                "model_name": pd.Series([key[0]] * (len(changed) + len(gone)), dtype=object), "silent_since": changed + gone,
                "sla_hours": sla, "ended_at": pd.array([after.get(s) for s in changed + gone], dtype="Int64"),
                "withdrawn": [False] * len(changed) + [True] * len(gone), "revision": revision + 1})
    return follow


def start_watch(spark: SparkSession, source_dir: str, file_glob: str, schema, state_dir: str, every: str | None = "1 minute",
                now: datetime | None = None) -> StreamingQuery:
    """Starts to follow the commit files under ``source_dir``; timers are looked at ``every`` so often.

    Without ``every``, the query ends once it has read the files that are there. ``now`` sets the clock (UTC) to
    another time than the present. Changes of alarms are added to ``state_dir``; see ``current_alarms``."""
    shift = int((now.replace(tzinfo=timezone.utc).timestamp() - time.time()) * 1_000_000) if now else 0
    session = spark.newSession()  # the setting below is for this query alone
    if not every:
        session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")  # pending timers would keep it alive
    commits = session.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(source_dir)
    spans = (commits.select("model_name", default_sla(F.col("model_name")).cast("int").alias("sla_hours"),
                            epoch_micros(parse_iso_utc("committed_at")).alias("at")).where("at is not null")
             .mapInPandas(_spans_of_batch, SPANS))
    changes = spans.groupBy("model_name").applyInPandasWithState(
        _follow_model(shift), CHANGES, STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)
    return (changes.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True})).start(f"{state_dir}/changes"))


def current_alarms(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alarm as it stands after all corrections; ``ended_at`` is null while the silence lasts."""
    path = f"{state_dir}/changes"
    changes = spark.read.schema(CHANGES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CHANGES)
    newest = F.max_by(F.struct("sla_hours", "ended_at", "withdrawn"), "revision").alias("newest")

    def utc(micros):
        return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH_NTZ).cast("timestamp_ntz"))

    return (changes.groupBy("model_name", "silent_since").agg(newest).where(~F.col("newest.withdrawn"))
            .select("model_name", utc(F.col("silent_since")).alias("silent_since"), "newest.sla_hours",
                    utc(F.col("silent_since") + F.col("newest.sla_hours") * F.lit(HOUR)).alias("breached_at"),
                    utc(F.col("newest.ended_at")).alias("ended_at")))


def stream_silence_alarms(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """All silences of the commit log that had outlasted their SLA at the check time."""
    state_dir = state_dir or work_dir(spark, "silence-alarms")
    schema = spark.read.parquet(table_path(data_dir, "table_commits")).schema
    start_watch(spark, *stream_location(spark, data_dir, "table_commits"), schema, state_dir, every=None,
                now=CHECK_AT).awaitTermination()
    return current_alarms(spark, state_dir).where(F.col("breached_at") < F.lit(CHECK_AT).cast("timestamp_ntz"))


# Reference SQL (DuckDB): each commit time with the next one of its model.
STREAM_SILENCE_ALARMS_SQL = r"""
with t as (
  select distinct model_name, case when regexp_matches(committed_at,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
    then try_cast(committed_at as timestamptz) at time zone 'UTC' end as silent_since,
    case when lower(model_name) like '%orders%' or lower(model_name) like '%lineitem%' then 24 else 48 end as sla_hours
  from table_commits),
s as (select *, silent_since + to_hours(sla_hours) as breached_at,
        lead(silent_since) over (partition by model_name order by silent_since) as ended_at
      from t where silent_since is not null)
select model_name, silent_since, sla_hours, breached_at, ended_at from s
where breached_at < timestamp '2026-12-01 00:00:00' and (ended_at is null or ended_at > breached_at)
"""
