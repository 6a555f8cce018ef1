"""Encode and decode alert messages using the envelope shared by all detectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline import names
from hertzline.functions import payloads
from hertzline.functions.columns import all_of, all_not_null
from hertzline.functions.numbers import finite
from hertzline.schemas import (
    ALERT_DOCUMENT_SCHEMA,
    ALERT_READING_SCHEMA,
    DOUBLE,
    LOG_POSITION_KEYS,
)

MIN_SEVERITY = 1
MAX_SEVERITY = 5

ENVELOPE_COLUMNS = [
    name for name in ALERT_DOCUMENT_SCHEMA.names if name not in ("doc_id", "raw")
]


def with_envelope(alerts: DataFrame, detector: str) -> DataFrame:
    """Add the event type and detector name, and clamp severity to the valid range."""
    severity = F.greatest(F.lit(MIN_SEVERITY), F.least(F.lit(MAX_SEVERITY), "severity"))
    return alerts.withColumns(
        {
            "event_type": F.lit(names.ALERT_EVENT),
            "detector": F.lit(detector),
            "severity": severity,
        }
    )


def encode_alert_message(*extra_fields: Column) -> Column:
    """Serialize the envelope columns and any extra fields as a JSON message."""
    fields = (
        F.col(name).alias("@timestamp" if name == "event_ts" else name)
        for name in ENVELOPE_COLUMNS
    )
    return payloads.encode(*fields, *extra_fields)


def _nullify_non_finite_fields(raw: Column) -> Column:
    fields = (
        (
            finite(raw[field.name]) if field.dataType == DOUBLE else raw[field.name]
        ).alias(field.name)
        for field in ALERT_READING_SCHEMA
    )
    return F.when(raw.isNotNull(), F.struct(*fields))


def _is_non_null_variant(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


_COLUMNS = {
    "event_ts": payloads.time_field("@timestamp"),
    "alert_generated_at": payloads.time_field("alert_generated_at"),
    "severity": payloads.variant_field("severity", payloads.as_int32),
    **{
        name: payloads.text_field(name)
        for name in (
            "event_type",
            "detector",
            "alert_type",
            "reason",
            "grid",
            "station",
            "source",
        )
    },
    **{
        name: payloads.number_field(name)
        for name in ("frequency_hz", "deviation_hz", "age_sec")
    },
    "raw": payloads.JsonField(
        "raw", ALERT_READING_SCHEMA.simpleString(), _nullify_non_finite_fields
    ),
    "p_anom": payloads.JsonField(
        "raw", ALERT_READING_SCHEMA.simpleString(), lambda raw: finite(raw.p_anom)
    ),
    "event_ts_given": payloads.text_field("@timestamp", F.isnotnull),
    "alert_generated_at_given": payloads.text_field("alert_generated_at", F.isnotnull),
    "severity_given": payloads.variant_field("severity", _is_non_null_variant),
}


def decode_alerts(log: DataFrame, *columns: str) -> DataFrame:
    """Parse alert log payloads, adding ``is_object`` and the requested typed columns."""
    return payloads.parse_json_fields(
        log, "payload", {name: _COLUMNS[name] for name in columns}
    )


def decode_valid_alerts(log: DataFrame, *columns: str) -> DataFrame:
    """Decode alerts that have a station and a valid timestamp, including any extra ``columns``."""
    decoded = decode_alerts(log, "station", "event_ts", *columns)
    return decoded.filter(all_not_null("station", "event_ts")).drop(
        "payload", "is_object"
    )


def document_id() -> Column:
    """Build the alert store ID from a record's log position, so it is stable across redeliveries."""
    return F.concat_ws("-", *LOG_POSITION_KEYS)


def to_alert_documents(log: DataFrame) -> DataFrame:
    """Add the alert store columns and an ``accepted`` flag for records that pass type validation."""
    typed_columns = ("event_ts", "alert_generated_at", "severity")
    presence_flags = [f"{name}_given" for name in typed_columns]
    has_valid_types = all_of(
        F.col(name).isNotNull() | ~F.col(flag)
        for name, flag in zip(typed_columns, presence_flags)
    )
    return (
        decode_alerts(log, *ENVELOPE_COLUMNS, "raw", *presence_flags)
        .withColumns(
            {"doc_id": document_id(), "accepted": F.col("is_object") & has_valid_types}
        )
        .drop("is_object", *presence_flags)
    )


def normalize_alerts(log: DataFrame) -> DataFrame:
    """Normalize alerts from all three detectors to a common schema and deduplicate by log position.

    Records that are not JSON objects have ``is_object`` set to false and retain their ``payload``.
    """
    common_columns = [name for name in ENVELOPE_COLUMNS if name != "event_type"]
    measurement_columns = ("frequency_hz", "deviation_hz")
    return (
        decode_alerts(log, *common_columns, *measurement_columns, "age_sec", "raw")
        .select(
            *LOG_POSITION_KEYS,
            *common_columns,
            *(
                F.coalesce(name, f"raw.{name}").alias(name)
                for name in measurement_columns
            ),
            "age_sec",
            "raw.p_anom",
            "is_object",
            F.when(~F.col("is_object"), F.col("payload")).alias("payload"),
        )
        .dropDuplicates(LOG_POSITION_KEYS)
    )
