"""Message and table schemas shared across jobs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_names_by_type(schema: StructType, data_type: DataType) -> tuple[str, ...]:
    """Return the names of the fields with the given data type."""
    return tuple(field.name for field in schema if field.dataType == data_type)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, casting existing ones and filling the rest with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no task needs a Python worker."""
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


POLL_SCHEMA = build_schema(
    poll_id=LONG, polled_at=TIMESTAMP, poller=STRING, source=STRING, message=STRING
)

LOG_RECORD_SCHEMA = build_schema(
    topic=STRING,
    partition_no=LONG,
    offset_no=LONG,
    appended_at=TIMESTAMP,
    payload=STRING,
)

OFFSET_COMMIT_SCHEMA = build_schema(
    group_id=STRING,
    topic=STRING,
    partition_no=LONG,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)

COLLECTOR_LINE_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)

# One JSON line written by the standalone collector.
COLLECTOR_MESSAGE_SCHEMA = build_schema(
    ts_utc=STRING,
    z=STRING,
    n=STRING,
    d=STRING,
    f1=DOUBLE,
    f2=DOUBLE,
    phase_deg=DOUBLE,
    dt=DOUBLE,
    f_864=DOUBLE,
)

# The JSON payload of a telemetry topic record. ``n`` is the station.
TELEMETRY_MESSAGE_SCHEMA = build_schema(
    **{"@timestamp": STRING},
    ingest_ts=STRING,
    source_ts_raw=STRING,
    stream=STRING,
    event_type=STRING,
    grid=STRING,
    source=STRING,
    n=STRING,
    d=STRING,
    phase_deg=DOUBLE,
    dt=DOUBLE,
    frequency_hz=DOUBLE,
    deviation_hz=DOUBLE,
    abs_deviation_mhz=DOUBLE,
)

HISTORY_SCHEMA = build_schema(
    event_ts=TIMESTAMP,
    event_date=DATE,
    grid=STRING,
    source=STRING,
    station=STRING,
    d=STRING,
    frequency_hz=DOUBLE,
    deviation_hz=DOUBLE,
    dev_abs_hz=DOUBLE,
    abs_deviation_mhz=DOUBLE,
    phase_deg=DOUBLE,
    dt=DOUBLE,
    source_ts_raw=STRING,
    ingest_ts=STRING,
)

POLL_READING_SCHEMA = StructType(
    [*build_schema(poll_id=LONG, polled_at=TIMESTAMP), *HISTORY_SCHEMA]
)

RAW_RECORD_SCHEMA = build_schema(
    poll_id=LONG,
    ingest_ts=TIMESTAMP,
    source=STRING,
    original=STRING,
    f_dyn_code=STRING,
    f_dyn=DOUBLE,
    f2=DOUBLE,
    f1=DOUBLE,
    f0=DOUBLE,
    frequency_hz=DOUBLE,
)

DEAD_LETTER_SCHEMA = build_schema(
    poll_id=LONG,
    dlq_reason=STRING,
    tag=STRING,
    message=STRING,
    source=STRING,
    ingest_ts=TIMESTAMP,
    event_ts=TIMESTAMP,
)

QUARANTINE_SCHEMA = build_schema(
    partition_no=LONG,
    offset_no=LONG,
    appended_at=TIMESTAMP,
    reason=STRING,
    payload=STRING,
)

RULE_ALERT_SCHEMA = build_schema(
    partition_no=LONG,
    offset_no=LONG,
    alert_type=STRING,
    event_ts=TIMESTAMP,
    alert_generated_at=TIMESTAMP,
    event_type=STRING,
    detector=STRING,
    reason=STRING,
    severity=INT,
    grid=STRING,
    station=STRING,
    source=STRING,
    message=STRING,
)

PREDICTION_SCHEMA = build_schema(
    partition_no=LONG,
    offset_no=LONG,
    event_ts=TIMESTAMP,
    grid=STRING,
    station=STRING,
    p_anom=DOUBLE,
    alert_type=STRING,
    severity=INT,
    reason=STRING,
    model_version=INT,
    history_rows=LONG,
)

ALERT_READING_SCHEMA = build_schema(
    frequency_hz=DOUBLE,
    deviation_hz=DOUBLE,
    dev_abs_hz=DOUBLE,
    phase_deg=DOUBLE,
    dt=DOUBLE,
    p_anom=DOUBLE,
    source_ts_raw=STRING,
    ingest_ts=STRING,
    d=STRING,
)

ALERT_DOCUMENT_SCHEMA = build_schema(
    doc_id=STRING,
    event_ts=TIMESTAMP,
    alert_generated_at=TIMESTAMP,
    event_type=STRING,
    detector=STRING,
    alert_type=STRING,
    reason=STRING,
    severity=INT,
    grid=STRING,
    station=STRING,
    source=STRING,
    raw=ALERT_READING_SCHEMA,
)

RULE_PROFILE_SCHEMA = build_schema(
    profile=STRING,
    nominal_hz=DOUBLE,
    freq_low=DOUBLE,
    freq_high=DOUBLE,
    dev_warn=DOUBLE,
    dev_crit=DOUBLE,
    hard_min=DOUBLE,
    hard_max=DOUBLE,
    stale_sec=INT,
    cooldown_sec=INT,
)

# The key columns of a log record, and the sort columns for records within a topic.
LOG_POSITION_KEYS = ["topic", "partition_no", "offset_no"]
LOG_ORDER_COLUMNS = ["appended_at", "partition_no", "offset_no"]

# A change record with this column set to true deletes its key from a keyed table.
TOMBSTONE_COLUMN = "_removed"
