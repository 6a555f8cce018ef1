"""Correlate alerts with each other and with the underlying readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hertzline import names
from hertzline.functions.columns import all_of, all_not_null
from hertzline.functions.times import (
    seconds_between,
    slot,
    collect_time_range,
    utc_date,
)
from hertzline.operators import components
from hertzline.operators.alerts import decode_valid_alerts
from hertzline.operators.joins import join_lookup
from hertzline.operators.measures import max_measure, min_measure, row_count
from hertzline.operators.readings import DEFAULT_THRESHOLDS, deviation
from hertzline.operators.runs import aggregate_slot_spans, with_session_start
from hertzline.operators.sequences import (
    RangeSpec,
    aggregate_over_range,
    aggregate_over_ranges,
    prefilter_nearby_events,
    with_preceding,
)
from hertzline.session import cached, materialize

_READING_KEY = ["station", "event_ts"]
_DETECTOR_FLAGS = {
    "by_rules": names.RULE_DETECTOR,
    "by_stateless": names.DEVIATION_DETECTOR,
    "by_model": names.MODEL_DETECTOR,
}


def detector_agreement(log: DataFrame) -> DataFrame:
    """Count the readings flagged by each combination of the three detectors per day."""
    detector = F.col("detector")
    is_frequency_alert = F.col("alert_type").startswith(names.FREQUENCY_ALERT_PREFIX)
    daily_total = F.sum("readings").over(Window.partitionBy("event_date"))
    return (
        decode_valid_alerts(log, "detector", "alert_type")
        .filter(is_frequency_alert & detector.isin(*_DETECTOR_FLAGS.values()))
        .groupBy(*_READING_KEY)
        .agg(
            *(
                F.bool_or(detector == name).alias(flag)
                for flag, name in _DETECTOR_FLAGS.items()
            )
        )
        .groupBy(utc_date("event_ts").alias("event_date"), *_DETECTOR_FLAGS)
        .agg(F.count("*").alias("readings"))
        .withColumn("share", F.col("readings") / daily_total)
    )


def alert_context(
    documents: DataFrame,
    readings: DataFrame,
    min_severity: int = 4,
    half_window: timedelta = timedelta(seconds=300),
) -> DataFrame:
    """Summarize the station's readings around each severe alert and find its next normal reading."""
    severe_alerts = documents.filter(F.col("severity") >= min_severity).select(
        "doc_id", *_READING_KEY
    )
    severe_alerts = materialize(severe_alerts, "severe-alerts")
    context_measures = {
        "readings": row_count(),
        "min_hz": min_measure("frequency_hz"),
        "max_hz": max_measure("frequency_hz"),
    }
    with cached(readings):
        nearby_readings = prefilter_nearby_events(
            readings, severe_alerts, ["station"], "event_ts", half_window
        )
        normal_readings = readings.filter(
            F.abs(deviation(F.col("frequency_hz"))) < DEFAULT_THRESHOLDS.dev_warn
        )
        ranges = [
            RangeSpec(nearby_readings, context_measures, -half_window, half_window),
            RangeSpec(
                normal_readings,
                {"recovered_ts": min_measure("event_ts")},
                since=timedelta.resolution,
            ),
        ]
        context_stats = aggregate_over_ranges(
            severe_alerts, ["station"], "event_ts", ranges
        )
    return join_lookup(severe_alerts, context_stats, _READING_KEY).fillna(
        {"readings": 0}
    )


def match_episodes_to_alerts(
    episodes: DataFrame, documents: DataFrame, log: DataFrame
) -> DataFrame:
    """Find the first frequency alert from the rule and model detectors in each station episode.

    Considers both stored alerts and those pending in the log. An episode with no alert is marked
    ``missed``. The flag is null for episodes outside the overall time range of these alerts, since
    the detectors may not have been running.

    Episode length is unbounded, so this avoids a range join. Alerts and episode starts are unioned
    and sorted by time, and the next alert matches if it occurs no later than the episode's end.
    """
    detectors = {
        "rule_alert_ts": names.RULE_DETECTOR,
        "model_alert_ts": names.MODEL_DETECTOR,
    }
    is_frequency_alert = F.col("alert_type").startswith(names.FREQUENCY_ALERT_PREFIX)
    alert_columns = [*_READING_KEY, "detector", "alert_type"]
    alerts = materialize(
        decode_valid_alerts(log, "detector", "alert_type")
        .select(*alert_columns)
        .union(documents.filter(all_not_null(*_READING_KEY)).select(*alert_columns))
        .filter(is_frequency_alert & F.col("detector").isin(*detectors.values()))
        .select(*_READING_KEY, "detector", F.lit(True).alias("is_alert"))
        .distinct(),
        "alerts",
    )
    is_monitored = F.lit(False)
    if time_range := collect_time_range(alerts, "event_ts"):
        is_monitored = (F.col("end_ts") >= time_range.first) & (
            F.col("start_ts") <= time_range.last
        )
    episode_starts = episodes.withColumns(
        {"event_ts": F.col("start_ts"), "is_alert": F.lit(False)}
    )
    timeline = with_preceding(
        episode_starts.unionByName(alerts, allowMissingColumns=True),
        keys=["station"],
        order=["event_ts", "is_alert"],
        measures={
            name: min_measure(F.when(F.col("detector") == detector, F.col("event_ts")))
            for name, detector in detectors.items()
        },
        descending=True,
        keep=~F.col("is_alert"),
    )
    matched_timestamps = {
        name: F.when(F.col(name) <= F.col("end_ts"), F.col(name)) for name in detectors
    }
    is_missed = F.when(is_monitored, F.coalesce(*detectors).isNull()).alias("missed")
    return timeline.withColumns(matched_timestamps).select(
        *episodes.columns, *detectors, is_missed
    )


def summarize_escalations(
    documents: DataFrame, max_delay: timedelta = timedelta(seconds=600)
) -> DataFrame:
    """Compute the warning-to-critical escalation rate and mean lead time per station."""
    alerts = documents.filter(
        (F.col("detector") == names.RULE_DETECTOR) & all_not_null(*_READING_KEY)
    )
    warning_outcomes = aggregate_over_range(
        probes=alerts.filter(F.col("alert_type") == names.WARNING_DEVIATION),
        events=alerts.filter(
            F.col("alert_type").isin(names.CRITICAL_DEVIATION, names.OUT_OF_BAND)
        ),
        keys=["station"],
        time="event_ts",
        since=timedelta(microseconds=1),
        until=max_delay,
        measures={"escalated_ts": min_measure("event_ts")},
    )
    return warning_outcomes.groupBy("station").agg(
        F.count("*").alias("warnings"),
        F.count("escalated_ts").alias("escalated"),
        (F.count("escalated_ts") / F.count("*")).alias("escalation_share"),
        F.avg(seconds_between("event_ts", "escalated_ts")).alias("mean_lead_sec"),
    )


def group_correlated_alerts(
    documents: DataFrame, station_gap_sec: int = 300, grid_gap_sec: int = 30
) -> DataFrame:
    """Transitively group rule alerts that are close in time and share a station, or a grid and type.

    To avoid pairwise links, alerts are sessionized by station and by grid and type. Each alert is
    an edge between its two sessions, and the groups are the connected components of that graph.
    """
    alerts = documents.filter(
        (F.col("detector") == names.RULE_DETECTOR) & F.col("event_ts").isNotNull()
    ).select("doc_id", "event_ts", "station", "grid", "alert_type")
    edges = _with_session_id(alerts, alerts, ["station"], station_gap_sec, "a")
    edges = _with_session_id(edges, alerts, ["grid", "alert_type"], grid_gap_sec, "b")
    edges = materialize(edges.select("doc_id", "event_ts", "a", "b"), "spells")

    component_labels = components.connected_components(edges.select("a", "b"))
    members = materialize(
        components.rename(edges, "a", component_labels).drop("b"), "groups"
    )
    groups = members.groupBy("a").agg(
        F.min("doc_id").alias("group_id"),
        F.count("*").alias("group_alerts"),
        F.min("event_ts").alias("group_start"),
        F.max("event_ts").alias("group_end"),
    )
    return join_lookup(members, groups, ["a"]).drop("a", "event_ts")


def _with_session_id(
    df: DataFrame,
    alerts: DataFrame,
    keys: Sequence[str],
    gap_sec: int,
    output_column: str,
) -> DataFrame:
    """Add a session ID, the session's minimum ``doc_id``. A row with an unknown key is its own session."""
    keyed_alerts = alerts.filter(all_of(F.col(key) != names.UNKNOWN for key in keys))
    spans = aggregate_slot_spans(
        keyed_alerts, keys, "event_ts", gap_sec, F.min("doc_id").alias(output_column)
    )
    session_id = F.min(output_column).over(Window.partitionBy(*keys, "spell_start"))
    sessions = with_session_start(spans, keys, gap_sec).select(
        *keys, "slot", session_id.alias(output_column)
    )
    slotted = df.withColumn("slot", slot("event_ts", gap_sec))
    return join_lookup(slotted, sessions, [*keys, "slot"]).withColumn(
        output_column, F.coalesce(output_column, "doc_id")
    )
