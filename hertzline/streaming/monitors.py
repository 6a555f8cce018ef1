"""Streaming jobs that maintain the monitoring tables.

None of them sets a watermark, so late records update the tables no matter how late they arrive.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from hertzline.functions.times import (
    collect_distinct_dates,
    collect_time_range,
    utc_date,
)
from hertzline.operators import live_views, polls
from hertzline.operators.alerts import decode_valid_alerts
from hertzline.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LOG_POSITION_KEYS,
    LONG,
    TOMBSTONE_COLUMN,
    STRING,
    TIMESTAMP,
    build_schema,
)
from hertzline.session import cached
from hertzline.sources.landing import PollSource
from hertzline.sources.tables import AppendTable, DailyTable, KeyedTable
from hertzline.sources.topics import Log
from hertzline.streaming.runner import StreamSettings, start_job

log = logging.getLogger(__name__)


def open_window_table(path: str) -> KeyedTable:
    """Open the table of frequency statistics per grid and sliding window."""
    schema = build_schema(
        grid=STRING,
        window_start=TIMESTAMP,
        records=LONG,
        min_hz=DOUBLE,
        max_hz=DOUBLE,
        mean_hz=DOUBLE,
        out_of_band=LONG,
        stale=LONG,
    )
    return KeyedTable(path, schema, ["grid", "window_start"])


def start_windows(
    spark: SparkSession, telemetry: Log, path: str, stream: StreamSettings
) -> StreamingQuery:
    """Start upserting sliding-window statistics into the window table."""
    windows = live_views.aggregate_sliding_windows(stream.read(spark, telemetry))
    return start_job(
        windows, open_window_table(path).upsert, stream, output_mode="update"
    )


def open_status_table(path: str) -> KeyedTable:
    """Open the table of each station's latest reading and state."""
    schema = build_schema(
        station=STRING,
        grid=STRING,
        event_ts=TIMESTAMP,
        frequency_hz=DOUBLE,
        state=STRING,
        records=LONG,
        last_appended_at=TIMESTAMP,
    )
    return KeyedTable(path, schema, ["station"])


def start_status(
    spark: SparkSession, telemetry: Log, path: str, stream: StreamSettings
) -> StreamingQuery:
    """Start upserting each station's latest status into the status table."""
    status = live_views.get_latest_station_status(stream.read(spark, telemetry))
    return start_job(
        status, open_status_table(path).upsert, stream, output_mode="update"
    )


def open_health_table(path: str) -> KeyedTable:
    """Open the table of poll outcomes per source and hour."""
    schema = build_schema(
        source=STRING,
        hour_start=TIMESTAMP,
        polls=LONG,
        good=LONG,
        **dict.fromkeys(polls.DLQ_TAGS, LONG),
        failure_share=DOUBLE,
    )
    return KeyedTable(path, schema, ["source", "hour_start"])


def start_health_monitor(
    spark: SparkSession, source: PollSource, path: str, stream: StreamSettings
) -> StreamingQuery:
    """Start upserting hourly poll outcomes into the health table."""
    health = polls.compute_hourly_health(
        polls.parse_polls(source.stream(spark, stream.batch_size))
    )
    return start_job(
        health, open_health_table(path).upsert, stream, output_mode="update"
    )


def open_silence_table(path: str) -> KeyedTable:
    """Open the table of reporting gaps per station. An ongoing gap has a null ``resumed_at``."""
    schema = build_schema(
        station=STRING, last_heard_at=TIMESTAMP, resumed_at=TIMESTAMP, silent_sec=DOUBLE
    )
    return KeyedTable(path, schema, ["station", "last_heard_at"])


def start_silences(
    spark: SparkSession, telemetry: Log, path: str, stream: StreamSettings
) -> StreamingQuery:
    """Start maintaining the silence table. The current time is the latest arrival of any record.

    If a station's records arrive out of order, they are counted and their time spans are
    appended to the ``out_of_order`` table in the checkpoint directory.
    """
    out_of_order_table = AppendTable(f"{stream.checkpoint}/out_of_order")
    state_schema = build_schema(station=STRING, last_heard_at=TIMESTAMP, silent=BOOLEAN)
    state_table = KeyedTable(
        f"{stream.checkpoint}/last_heard", state_schema, ["station"], fold_every=50
    )

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        if state_table.has_commit(batch.sparkSession, commit_id):
            return
        with cached(live_views.compute_activity_spans(batch)) as spans:
            end_range = collect_time_range(spans, "end_ts")
            if end_range is None:
                return
            previous_state = state_table.read(batch.sparkSession)
            late_spans = live_views.find_late_spans(spans, previous_state)
            if late_count := late_spans.agg(F.sum("records")).first()[0]:
                log.warning("up to %d records came out of order", late_count)
                out_of_order_table.append(late_spans, commit_id)
            with cached(
                live_views.find_activity_gaps(spans, previous_state, now=end_range.last)
            ) as gaps:
                changes = gaps.filter(F.col("silent") | F.col("reported"))
                open_silence_table(path).upsert(
                    changes.withColumn(TOMBSTONE_COLUMN, ~F.col("silent")), commit_id
                )
                state_table.upsert(gaps.filter(F.col("resumed_at").isNull()), commit_id)

    return start_job(stream.read(spark, telemetry), write_batch, stream)


def open_incident_table(path: str) -> KeyedTable:
    """Open the incident table, which has one row per station and session window of alerts."""
    schema = build_schema(
        station=STRING,
        start_ts=TIMESTAMP,
        end_ts=TIMESTAMP,
        alerts=LONG,
        detectors=LONG,
        max_severity=INT,
        detector_names=ArrayType(STRING),
    )
    return KeyedTable(path, schema, ["station", "start_ts"])


def start_incidents(
    spark: SparkSession, alerts: Log, path: str, stream: StreamSettings
) -> StreamingQuery:
    """Start maintaining the incident table. A late alert may merge two incidents."""
    incident_table = open_incident_table(path)
    session_gap = timedelta(seconds=live_views.INCIDENT_GAP_SEC)

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        with cached(live_views.build_partial_incidents(batch)) as partial_incidents:
            start_range = collect_time_range(partial_incidents, "start_ts")
            if start_range is None:
                return
            # An incident's end_ts never decreases, so filtering on it safely skips older files.
            existing = incident_table.read(
                batch.sparkSession, F.col("end_ts") >= start_range.first - session_gap
            )
            incident_table.upsert(
                live_views.compute_incident_changes(partial_incidents, existing),
                commit_id,
            )

    valid_alerts = decode_valid_alerts(
        stream.read(spark, alerts), "detector", "severity"
    )
    return start_job(
        valid_alerts.dropDuplicates(LOG_POSITION_KEYS), write_batch, stream
    )


def open_confirmation_table(path: str) -> KeyedTable:
    """Open the table of rule-based frequency alerts and their confirming model alert counts."""
    schema = build_schema(
        partition_no=LONG,
        offset_no=LONG,
        station=STRING,
        alert_type=STRING,
        event_ts=TIMESTAMP,
        confirmations=LONG,
        max_p_anom=DOUBLE,
    )
    return KeyedTable(path, schema, ["partition_no", "offset_no"])


def start_confirmations(
    spark: SparkSession, alerts: Log, path: str, stream: StreamSettings
) -> StreamingQuery:
    """Start maintaining the confirmation table from the rule and model alert topics.

    A stream-stream join would hold all of a station's alerts in one task and emit every pair.
    Instead, alerts are stored by date and each batch recomputes counts only near its event times.
    """
    schema = build_schema(
        topic=STRING,
        partition_no=LONG,
        offset_no=LONG,
        station=STRING,
        alert_type=STRING,
        event_ts=TIMESTAMP,
        event_date=DATE,
        p_anom=DOUBLE,
    )
    alert_table = DailyTable(f"{stream.checkpoint}/alerts", schema)
    time_margin = timedelta(seconds=3 * live_views.CONFIRMATION_SEC)

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        with cached(batch):
            alert_table.append(batch, commit_id)
            date_bounds = (
                utc_date(F.col("event_ts") + shift)
                for shift in (-time_margin, time_margin)
            )
            stored_alerts = alert_table.read(
                batch.sparkSession, collect_distinct_dates(batch, *date_bounds)
            )
            open_confirmation_table(path).upsert(
                live_views.confirmations(batch, stored_alerts), commit_id
            )

    return start_job(
        live_views.select_confirmation_alerts(stream.read(spark, alerts)),
        write_batch,
        stream,
    )
