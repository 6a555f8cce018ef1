"""Views maintained by the monitoring streams.

Windows and status are plain streaming aggregations whose state Spark manages. Silences, incidents
and confirmations can be updated or retracted by later records, so each is an incremental update
that takes the stored state and the new records and returns the changed rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hertzline import names
from hertzline.functions import payloads
from hertzline.functions.columns import all_not_null
from hertzline.functions.times import seconds_between, utc_date
from hertzline.operators.alerts import decode_valid_alerts
from hertzline.operators.joins import join_lookup
from hertzline.operators.measures import max_measure, row_count
from hertzline.operators.readings import (
    DEFAULT_THRESHOLDS,
    classify_frequency,
    is_out_of_band,
    is_plausible,
)
from hertzline.operators.runs import aggregate_slot_spans, with_session_start
from hertzline.operators.sequences import (
    aggregate_over_range,
    prefilter_nearby_events,
    cumulative_window,
)
from hertzline.operators.telemetry import decode_telemetry
from hertzline.schemas import LOG_ORDER_COLUMNS, TOMBSTONE_COLUMN

SILENCE_SEC = 60
INCIDENT_GAP_SEC = 300
CONFIRMATION_SEC = 60


def aggregate_sliding_windows(
    log: DataFrame, window_duration: str = "5 minutes", slide_duration: str = "1 minute"
) -> DataFrame:
    """Compute frequency statistics per grid and sliding event-time window."""
    frequency = F.col("frequency_hz")
    is_stale = seconds_between("event_ts", "appended_at") > DEFAULT_THRESHOLDS.stale_sec
    return (
        decode_telemetry(log, "grid", "event_ts", "frequency_hz")
        .filter(F.col("event_ts").isNotNull() & is_plausible(frequency))
        .groupBy(
            F.coalesce("grid", F.lit(names.UNKNOWN)).alias("grid"),
            F.window("event_ts", window_duration, slide_duration)["start"].alias(
                "window_start"
            ),
        )
        .agg(
            F.count("*").alias("records"),
            F.min(frequency).alias("min_hz"),
            F.max(frequency).alias("max_hz"),
            F.avg(frequency).alias("mean_hz"),
            F.count_if(is_out_of_band(frequency)).alias("out_of_band"),
            F.count_if(is_stale).alias("stale"),
        )
    )


def get_latest_station_status(log: DataFrame) -> DataFrame:
    """Return each station's latest reading by event time, along with its state."""
    latest = F.max(F.struct("event_ts", *LOG_ORDER_COLUMNS, "grid", "frequency_hz"))
    return (
        decode_telemetry(log, "station", "grid", "event_ts", "frequency_hz")
        .filter(all_not_null("station", "event_ts", "frequency_hz"))
        .groupBy("station")
        .agg(
            latest["grid"].alias("grid"),
            latest["event_ts"].alias("event_ts"),
            latest["frequency_hz"].alias("frequency_hz"),
            classify_frequency(latest["frequency_hz"]).alias("state"),
            F.count("*").alias("records"),
            F.max("appended_at").alias("last_appended_at"),
        )
    )


def compute_activity_spans(log: DataFrame, silence_sec: int = SILENCE_SEC) -> DataFrame:
    """Compute each station's activity spans by arrival time.

    Records without a station are grouped under null and only advance the stream's current time.
    """
    fields = {
        "sender": payloads.text_field("n"),
        "station": payloads.text_field("station"),
    }
    parsed = payloads.parse_json_fields(log, "payload", fields)
    parsed = parsed.withColumn("station", F.coalesce("sender", "station"))
    record_count = F.count("*").alias("records")
    return aggregate_slot_spans(
        parsed, ["station"], "appended_at", silence_sec, record_count
    ).drop("slot")


def find_activity_gaps(
    spans: DataFrame, last_seen: DataFrame, now: Column, silence_sec: int = SILENCE_SEC
) -> DataFrame:
    """Return the gap after each new span and stored last-seen time, and whether it is ``silent``.

    ``last_seen`` holds each station's ``last_heard_at`` and whether it is already flagged as
    ``silent``; that flag is returned as ``reported``. An ongoing gap has a null ``resumed_at``.
    """
    stored_spans = last_seen.select(
        "station",
        F.col("last_heard_at").alias("start_ts"),
        F.col("last_heard_at").alias("end_ts"),
        F.col("silent").alias("reported"),
    )
    new_spans = spans.filter(F.col("station").isNotNull())
    station_window = Window.partitionBy("station")
    stored_end_ts = F.max(F.when(F.col("reported").isNotNull(), F.col("end_ts"))).over(
        station_window
    )
    ordered_window = station_window.orderBy("end_ts")
    gap_sec = seconds_between("last_heard_at", F.coalesce("resumed_at", now))
    return (
        stored_spans.unionByName(new_spans, allowMissingColumns=True)
        .withColumn(
            "overtaken", F.col("reported").isNull() & (F.col("end_ts") <= stored_end_ts)
        )
        .filter(~F.col("overtaken").eqNullSafe(True))
        .select(
            "station",
            F.max("end_ts")
            .over(cumulative_window(ordered_window))
            .alias("last_heard_at"),
            F.lead("start_ts").over(ordered_window).alias("resumed_at"),
            F.coalesce("reported", F.lit(False)).alias("reported"),
        )
        .withColumns({"silent_sec": gap_sec, "silent": gap_sec > silence_sec})
    )


def find_late_spans(spans: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Find new spans that start before their station was last seen, too late to end a silence."""
    joined = join_lookup(spans, last_seen, ["station"], "inner")
    return joined.filter(F.col("start_ts") < F.col("last_heard_at")).select(
        *spans.columns
    )


def build_partial_incidents(
    alerts: DataFrame, gap_sec: int = INCIDENT_GAP_SEC
) -> DataFrame:
    """Aggregate distinct alerts into at most one partial incident per station and gap interval."""
    return aggregate_slot_spans(
        alerts,
        ["station"],
        "event_ts",
        gap_sec,
        F.count("*").alias("alerts"),
        F.collect_set("detector").alias("detector_names"),
        F.max("severity").alias("max_severity"),
    ).drop("slot")


def compute_incident_changes(
    partial_incidents: DataFrame,
    stored_incidents: DataFrame,
    gap_sec: int = INCIDENT_GAP_SEC,
) -> DataFrame:
    """Return upserts for new, extended or merged incidents, and tombstones for superseded ones."""
    affected = stored_incidents.join(
        partial_incidents.select("station").distinct(), "station", "left_semi"
    )
    combined = partial_incidents.unionByName(
        affected.select(
            *partial_incidents.columns, F.col("start_ts").alias("stored_start")
        ),
        allowMissingColumns=True,
    )
    detectors = F.array_distinct(F.flatten(F.collect_set("detector_names")))
    incidents = (
        with_session_start(combined, ["station"], gap_sec)
        .groupBy("station", "spell_start")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("alerts").alias("alerts"),
            F.size(detectors).cast("long").alias("detectors"),
            F.max("max_severity").alias("max_severity"),
            detectors.alias("detector_names"),
            F.collect_list("stored_start").alias("stored_starts"),
            F.bool_or(F.col("stored_start").isNull()).alias("changed"),
        )
    )
    start_times = F.array_union(F.array("spell_start"), "stored_starts")
    return (
        incidents.filter("changed")
        .withColumn("start_ts", F.explode(start_times))
        .withColumn(TOMBSTONE_COLUMN, F.col("start_ts") != F.col("spell_start"))
        .drop("spell_start", "stored_starts", "changed")
    )


def select_confirmation_alerts(log: DataFrame) -> DataFrame:
    """Select rule-based frequency alerts and model alerts, with the columns needed for matching."""
    is_frequency_alert = F.col("alert_type").startswith(names.FREQUENCY_ALERT_PREFIX)
    is_rule_frequency_alert = (
        F.col("topic") == names.RULE_ALERT_TOPIC
    ) & is_frequency_alert
    return (
        decode_valid_alerts(log, "alert_type", "p_anom")
        .filter(is_rule_frequency_alert | (F.col("topic") == names.MODEL_ALERT_TOPIC))
        .withColumn("event_date", utc_date("event_ts"))
    )


def confirmations(
    new_alerts: DataFrame, all_alerts: DataFrame, within_sec: int = CONFIRMATION_SEC
) -> DataFrame:
    """Recount the model alerts around each rule alert that the new alerts may affect.

    Both inputs come from ``select_confirmation_alerts``; ``all_alerts`` includes ``new_alerts``.
    """
    tolerance = timedelta(seconds=within_sec)

    def find_nearby_alerts(probes: DataFrame, topic: str) -> DataFrame:
        alerts = all_alerts.filter(F.col("topic") == topic)
        return prefilter_nearby_events(
            alerts, probes, ["station"], "event_ts", tolerance
        ).distinct()

    rule_alerts = find_nearby_alerts(new_alerts, names.RULE_ALERT_TOPIC)
    model_alerts = find_nearby_alerts(rule_alerts, names.MODEL_ALERT_TOPIC)
    measures = {"confirmations": row_count(), "max_p_anom": max_measure("p_anom")}
    counts = aggregate_over_range(
        rule_alerts,
        model_alerts,
        ["station"],
        "event_ts",
        -tolerance,
        tolerance,
        measures,
    )
    return join_lookup(rule_alerts, counts, ["station", "event_ts"]).select(
        "partition_no", "offset_no", "station", "alert_type", "event_ts", *measures
    )
