"""Telemetry messages: field definitions, encoding and decoding, and per-job validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline import names
from hertzline.functions import payloads
from hertzline.functions.columns import all_not_null
from hertzline.functions.numbers import finite, is_finite
from hertzline.functions.times import utc_date
from hertzline.schemas import (
    DOUBLE,
    HISTORY_SCHEMA,
    STRING,
    TELEMETRY_MESSAGE_SCHEMA,
    get_field_names_by_type,
)
from hertzline.settings import NOMINAL_HZ

TEXT_FIELDS = get_field_names_by_type(TELEMETRY_MESSAGE_SCHEMA, STRING)
NUMBER_FIELDS = get_field_names_by_type(TELEMETRY_MESSAGE_SCHEMA, DOUBLE)

# Numeric columns required for both training and scoring.
MEASUREMENT_COLUMNS = ("frequency_hz", "deviation_hz", "phase_deg", "dt")

_FIELDS = payloads.fields_from_schema(TELEMETRY_MESSAGE_SCHEMA)
_COLUMNS = {
    "event_ts": payloads.time_field("@timestamp"),
    "station": _FIELDS["n"],
    **{
        name: field
        for name, field in _FIELDS.items()
        if name not in ("@timestamp", "n")
    },
}


def _decode(log_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    selected_columns = ("stream", *columns) if columns else _COLUMNS
    return payloads.parse_json_fields(
        log_df, "payload", {name: _COLUMNS[name] for name in selected_columns}
    )


def decode_telemetry(log_df: DataFrame, *columns: str) -> DataFrame:
    """Decode the telemetry stream's log records into the given typed columns (all by default)."""
    decoded_df = _decode(log_df, columns)
    return decoded_df.filter(F.col("stream") == names.TELEMETRY_STREAM).drop(
        "is_object", "stream"
    )


def encode_telemetry_message() -> Column:
    """Serialize a row's history columns as a JSON telemetry message."""
    overrides = {
        "@timestamp": F.col("event_ts"),
        "stream": F.lit(names.TELEMETRY_STREAM),
        "event_type": F.lit(names.TELEMETRY_EVENT),
        "n": F.col("station"),
    }
    return payloads.encode(
        *(
            overrides[name].alias(name) if name in overrides else name
            for name in TEXT_FIELDS
        ),
        *(finite(name).alias(name) for name in NUMBER_FIELDS),
    )


def with_derived_columns(
    readings_df: DataFrame, nominal_hz: float = NOMINAL_HZ
) -> DataFrame:
    """Add the history columns derived from ``event_ts`` and ``frequency_hz``."""
    deviation = F.col("frequency_hz") - nominal_hz
    return readings_df.withColumns(
        {
            "event_date": utc_date("event_ts"),
            "deviation_hz": deviation,
            "dev_abs_hz": F.abs(deviation),
            "abs_deviation_mhz": F.abs(deviation) * 1000,
        }
    )


def history_rows(log_df: DataFrame, *log_columns: str) -> DataFrame:
    """Convert a telemetry log to history rows, appending any ``log_columns`` unchanged."""
    return (
        decode_telemetry(log_df)
        .filter(F.col("deviation_hz").isNotNull())
        .withColumns(
            {"event_date": utc_date("event_ts"), "dev_abs_hz": F.abs("deviation_hz")}
        )
        .select(*HISTORY_SCHEMA.names, *log_columns)
    )


def build_republish_records(history_df: DataFrame) -> DataFrame:
    """Return the history rows that the archiver would accept again, each with its encoded payload."""
    return history_df.filter(
        F.col("event_ts").isNotNull() & is_finite("deviation_hz")
    ).select(
        "event_ts",
        "station",
        "deviation_hz",
        encode_telemetry_message().alias("payload"),
    )


def decode_scorable_records(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode records that have a timestamp and all measurements, including any ``extra_columns``."""
    required_columns = ("event_ts", *MEASUREMENT_COLUMNS)
    return decode_telemetry(log_df, *required_columns, *extra_columns).filter(
        all_not_null(*required_columns)
    )


def validate_telemetry(log_df: DataFrame) -> DataFrame:
    """Decode every record and set ``fault`` to the reason it cannot be scored, or null if valid."""
    failure_reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(~F.col("stream").eqNullSafe(names.TELEMETRY_STREAM), "other_stream")
        .when(F.col("deviation_hz").isNull(), "no_deviation")
        .when(F.col("event_ts").isNull(), "bad_time")
        .when(~all_not_null(*MEASUREMENT_COLUMNS), "missing_feature")
    )
    return (
        _decode(log_df, ())
        .withColumn("fault", failure_reason)
        .drop("is_object", "stream")
    )


def select_quarantined_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed ``validate_telemetry``, with their payloads unchanged."""
    return validated_df.filter(F.col("fault").isNotNull()).select(
        "partition_no",
        "offset_no",
        "appended_at",
        F.col("fault").alias("reason"),
        "payload",
    )


def profile_fields(log_df: DataFrame) -> DataFrame:
    """Profile the observed JSON types of top-level fields alongside their declared types."""
    field_name = F.col("field_name")
    declared_type = F.when(field_name.isin(*NUMBER_FIELDS), "number").when(
        field_name.isin(*TEXT_FIELDS), "string"
    )
    return (
        payloads.explode_field_types(log_df.select("appended_at", "payload"), "payload")
        .groupBy("field_name", "json_type")
        .agg(
            declared_type.alias("declared_type"),
            F.count("*").alias("records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
