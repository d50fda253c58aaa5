"""Incident log: replaying create / detect / resolve / rank requests into incident rows.

An incident moves INJECTED -> DETECTED -> RESOLVED. Requests are decided in ``event_at``
order, ties by ``event_id``, and an illegal request leaves the incident unchanged, so each
transition happens at most once and its position in the order decides every later
verdict:

* the accepted create is the first valid create of the id;
* the accepted detect is the first detect after it with a valid (or no) severity;
* the accepted resolve is the first resolve after the accepted detect;
* a rank is accepted after the accepted create when it is at least 1; the last one wins.

These positions are per-incident minimums. The log is cleaned and written once; each
position is found in it with a grouped minimum and kept as a small table with one row per
incident, and one join brings them back to the requests. A hot incident id is split by
AQE's skew join, in the searches and in that last join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tablewatch.functions.dates import seconds_between
from tablewatch.functions.json import json_object, merge_objects, object_text
from tablewatch.functions.names import norm_name, strip_ws
from tablewatch.session import work_dir
from tablewatch.sources.parquet import stage_parquet

# The incident types and severities a create request may name.
INCIDENT_TYPES = ["schema_drift", "volume_anomaly", "sla_breach", "null_surge"]
SEVERITIES = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]

INCIDENT_COLUMNS = ["incident_id", "incident_type", "affected_model", "injected_at", "detected_at", "resolved_at",
                    "status", "severity", "z_score", "blast_radius_rank", "actual_rank", "incident_details",
                    "created_at"]


def _pos() -> Column:
    return F.struct(F.col("event_at"), F.col("event_id"))


def clean_requests(events: DataFrame) -> DataFrame:
    """Distinct requests with normalised type, severity and model, and whether a create or a
    detect is valid by itself."""
    ev = events.dropDuplicates(["event_id"]).withColumns({
        "__type": F.lower(strip_ws("incident_type")),
        "__sev": F.upper(strip_ws("severity")),
        "__model": strip_ws("affected_model"),
        "__pos": _pos(),
    })
    ev = ev.withColumns({"__valid_type": F.coalesce(F.col("__type").isin(INCIDENT_TYPES), F.lit(False)),
                         "__valid_sev": F.coalesce(F.col("__sev").isin(SEVERITIES), F.lit(False)),
                         "__has_model": F.coalesce(F.col("__model") != "", F.lit(False))})
    return ev.withColumns({
        "__valid_create": (F.col("action") == "create") & F.col("__valid_type") & F.col("__valid_sev") & F.col("__has_model"),
        "__detect_ok": (F.col("action") == "detect") & (F.col("severity").isNull() | F.col("__valid_sev"))})


def first_after(requests: DataFrame, positions: DataFrame, after: str, name: str) -> DataFrame:
    """Per incident, the first of ``requests`` later than its position ``after``, as ``name``.
    The matches are dealt out again before the minimum, so that a skewed join can be split."""
    later = (requests.select("incident_id", "__pos").join(positions.select("incident_id", after), "incident_id")
             .where(F.col("__pos") > F.col(after)).select("incident_id", "__pos"))
    return later.repartition("incident_id", "__pos").groupBy("incident_id").agg(F.min("__pos").alias(name))


def request_verdicts(events: DataFrame) -> DataFrame:
    """Every distinct request with its normalised fields, the per-incident positions of the
    accepted transitions, and ``accepted`` / ``reason`` verdicts."""
    spark = events.sparkSession
    out = work_dir(spark, "incident-requests")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(stage_parquet(df, f"{out}/{name}"))

    ev = written(clean_requests(events), "requests")
    creates = written(ev.where("__valid_create").groupBy("incident_id").agg(F.min("__pos").alias("__create_pos")), "creates")
    detects = written(first_after(ev.where("__detect_ok"), creates, "__create_pos", "__detect_pos"), "detects")
    resolves = first_after(ev.where(F.col("action") == "resolve"), detects, "__detect_pos", "__resolve_pos")
    positions = written(creates.join(detects, "incident_id", "left").join(resolves, "incident_id", "left"), "positions")
    ev = ev.join(positions, "incident_id", "left")
    valid_type, valid_sev, has_model = F.col("__valid_type"), F.col("__valid_sev"), F.col("__has_model")
    is_create, is_detect = F.col("action") == "create", F.col("action") == "detect"
    is_resolve, is_rank = F.col("action") == "resolve", F.col("action") == "rank"
    after_create = F.col("__create_pos").isNotNull() & (F.col("__pos") > F.col("__create_pos"))
    after_detect = F.col("__detect_pos").isNotNull() & (F.col("__pos") > F.col("__detect_pos"))

    known = after_create
    rank_ok = F.coalesce(F.col("actual_rank") >= 1, F.lit(False))
    accepted = (
        F.when(is_create, F.coalesce(F.col("__pos") == F.col("__create_pos"), F.lit(False)))
        .when(is_detect, F.coalesce(F.col("__pos") == F.col("__detect_pos"), F.lit(False)))
        .when(is_resolve, F.coalesce(F.col("__pos") == F.col("__resolve_pos"), F.lit(False)))
        .when(is_rank, known & rank_ok)
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(is_create, F.when(~valid_type, "invalid_type").when(~valid_sev, "invalid_severity")
              .when(~has_model, "missing_model").otherwise("duplicate_id"))
        .when(is_detect, F.when(~known, "unknown_incident").when(after_detect, "already_detected")
              .otherwise("invalid_severity"))
        .when(is_resolve, F.when(~known, "unknown_incident").when(~after_detect, "not_detected")
              .otherwise("already_resolved"))
        .when(is_rank, F.when(~known, "unknown_incident").otherwise("invalid_rank"))
        .otherwise("unknown_action")
    )
    return ev.withColumns({"accepted": accepted, "reason": reason})


def incident_table(verdicts: DataFrame) -> DataFrame:
    """The incident rows the accepted requests produce, one per created incident. One grouped
    aggregate gathers an incident's create, detect, resolve and last rank."""
    def of(action: str, *columns: Column) -> Column:
        return F.max(F.when(F.col("action") == action, F.struct(*columns)))

    rank = F.col("action") == "rank"
    t = verdicts.where("accepted").groupBy("incident_id").agg(
        of("create", F.col("event_at").alias("at"), F.col("__type").alias("type"), F.col("__model").alias("model"),
           F.col("__sev").alias("sev"), F.col("details").alias("details")).alias("__c"),
        of("detect", F.col("event_at").alias("at"), F.col("__sev").alias("sev"), F.col("z_score").alias("z"),
           F.col("blast_radius_rank").alias("brr"), F.col("details").alias("details")).alias("__d"),
        of("resolve", F.col("event_at").alias("at")).alias("__r"),
        F.max_by(F.when(rank, F.col("actual_rank")), F.when(rank, F.col("__pos"))).alias("actual_rank"),
    ).select("incident_id", F.col("__c.type").alias("incident_type"), F.col("__c.model").alias("affected_model"),
             F.col("__c.at").alias("injected_at"), F.col("__d.at").alias("detected_at"),
             F.col("__r.at").alias("resolved_at"), F.col("__c.sev").alias("__create_sev"),
             F.col("__d.sev").alias("__detect_sev"), F.col("__d.z").alias("__z"), F.col("__d.brr").alias("__brr"),
             "actual_rank", F.col("__c.details").alias("__create_details"), F.col("__d.details").alias("__detect_details"))
    details = merge_objects(json_object("__create_details"), json_object("__detect_details"))
    return t.select(
        "incident_id", "incident_type", "affected_model", "injected_at", "detected_at", "resolved_at",
        F.when(F.col("resolved_at").isNotNull(), "RESOLVED").when(F.col("detected_at").isNotNull(), "DETECTED")
        .otherwise("INJECTED").alias("status"),
        F.coalesce("__detect_sev", "__create_sev").alias("severity"),
        F.col("__z").cast("double").alias("z_score"), F.col("__brr").cast("int").alias("blast_radius_rank"),
        F.col("actual_rank").cast("int").alias("actual_rank"),
        object_text(details).alias("incident_details"),
        F.col("injected_at").alias("created_at"),
    )


def rejected_events(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(~F.col("accepted")).select("event_id", "incident_id", "action", "event_at", "reason")


def open_incidents(incidents: DataFrame) -> DataFrame:
    """Per (incident_type, affected_model), the newest incident that is not yet detected,
    ties to the greatest id. Open means INJECTED, not unresolved."""
    return (incidents.where(F.col("status") == "INJECTED")
            .groupBy("incident_type", "affected_model")
            .agg(F.max_by(F.struct("incident_id", "injected_at"), F.struct("injected_at", "incident_id")).alias("__o"))
            .select("incident_type", "affected_model", "__o.incident_id", "__o.injected_at"))


def open_by_name(incidents: DataFrame) -> DataFrame:
    """The newest undetected incident per type and model name, trimmed and in lower case, as
    ``incident_type``, ``name`` and ``incident_id``: what a new alarm of the model attaches to."""
    return (incidents.where(F.col("status") == "INJECTED")
            .groupBy("incident_type", norm_name("affected_model").alias("name"))
            .agg(F.max_by("incident_id", F.struct("injected_at", "incident_id")).alias("incident_id")))


def timed(incidents: DataFrame) -> DataFrame:
    """Adds the time to detect (injected -> detected) and to resolve (detected -> resolved) in
    seconds from whole milliseconds; NULL until the later time exists."""
    return incidents.withColumns({"mttd_seconds": seconds_between("injected_at", "detected_at"),
                                  "mttr_seconds": seconds_between("detected_at", "resolved_at")})


def incident_timings(incidents: DataFrame) -> DataFrame:
    """Incidents with their status and times to detect and to resolve."""
    return timed(incidents).select("incident_id", "incident_type", "affected_model", "status", "mttd_seconds", "mttr_seconds")


def detect_incidents(incidents: DataFrame, alarms: DataFrame, keep_stored: bool = True, created_details: str = "{}") -> DataFrame:
    """Creates the incidents named by ``alarms`` that do not exist yet (HIGH, INJECTED at the
    alarm time) and marks every alarmed incident detected at that time with its z-score and
    evidence. The stored severity and z-score win over the alarm's when ``keep_stored``. New incidents start with
    ``created_details``.

    ``alarms`` has incident_id, incident_type, model_name, detected_at, z_score, details."""
    known = incidents.select("incident_id")
    created = (alarms.join(known, "incident_id", "left_anti").select(
        "incident_id", "incident_type", F.col("model_name").alias("affected_model"),
        F.col("detected_at").alias("injected_at"), F.lit(None).cast("timestamp_ntz").alias("detected_at"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"), F.lit("INJECTED").alias("status"),
        F.lit("HIGH").alias("severity"), F.lit(None).cast("double").alias("z_score"),
        F.lit(None).cast("int").alias("blast_radius_rank"), F.lit(None).cast("int").alias("actual_rank"),
        F.lit(created_details).alias("incident_details"), F.col("detected_at").alias("created_at")))
    allinc = incidents.unionByName(created)
    a = alarms.select("incident_id", F.col("detected_at").alias("__at"), F.col("z_score").alias("__z"),
                      F.col("details").alias("__details"), F.lit(True).alias("__hit"))
    j = allinc.join(a, "incident_id", "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False)) & (F.col("status") == "INJECTED")
    z = F.coalesce("z_score", "__z") if keep_stored else F.coalesce("__z", "z_score")
    return j.select(
        "incident_id", "incident_type", "affected_model", "injected_at",
        F.when(hit, F.col("__at")).otherwise(F.col("detected_at")).alias("detected_at"), "resolved_at",
        F.when(hit, "DETECTED").otherwise(F.col("status")).alias("status"),
        F.when(hit & ~F.lit(keep_stored), "HIGH").otherwise(F.col("severity")).alias("severity"),
        F.when(hit, z).otherwise(F.col("z_score")).alias("z_score"), "blast_radius_rank", "actual_rank",
        F.when(hit, object_text(merge_objects(json_object("incident_details"), json_object("__details"))))
        .otherwise(F.col("incident_details")).alias("incident_details"), "created_at")


def outcomes(verdicts: DataFrame, action: str) -> DataFrame:
    return verdicts.where(F.col("action") == action)
