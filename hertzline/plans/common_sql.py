"""Shared DuckDB SQL expressions and CTEs, written for readability rather than performance."""

DECIMAL_PATTERN = r"[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?"


def json_object(expr: str) -> str:
    """Build SQL that parses a string as a JSON object, yielding NULL for anything else."""
    return f"""CASE WHEN json_valid({expr}) THEN
        CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"""


def text(path: str) -> str:
    """Build SQL that extracts a field from the JSON column ``j`` as a string."""
    return f"json_extract_string(j, '/{path}')"


def number(path: str) -> str:
    """Build SQL that extracts a numeric field from the JSON column ``j`` as a double."""
    return f"""CASE WHEN json_type(j, '/{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN {text(path)}::DOUBLE END"""


def int32(path: str) -> str:
    """Build SQL that extracts a 32-bit integer field from the JSON column ``j``."""
    return f"""CASE WHEN json_type(j, '/{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({text(path)} AS INTEGER) END"""


def iso_time(expr: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp, assuming UTC if it has no offset."""
    datetime_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""try_cast(CASE
        WHEN regexp_full_match({expr}, '{datetime_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)') THEN {expr}
        END AS TIMESTAMPTZ)"""


def source_clock(expr: str) -> str:
    """Build SQL that parses a station's ``dd.MM.yyyy HH:mm:ss`` timestamp as UTC."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d\.\d\d\.\d{{4}} \d\d:\d\d:\d\d')
        THEN try_strptime({expr}, '%d.%m.%Y %H:%M:%S') AT TIME ZONE 'UTC' END"""


def utc(timestamp: str) -> str:
    """Build SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"({timestamp} AT TIME ZONE 'UTC')"


def cut(unit: str, timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the minute, hour or day in UTC."""
    return f"(date_trunc('{unit}', {utc(timestamp)}) AT TIME ZONE 'UTC')"


def seconds(start_ts: str, end_ts: str) -> str:
    """Build SQL that computes ``end_ts - start_ts`` in seconds."""
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6)"


EVENT_DATE = f"{utc('event_ts')}::DATE"
LEVEL = "(round(f * 1000) - 50000)::INTEGER"

TELEMETRY_CTE = f"""
records AS (SELECT *, {json_object("payload")} AS j FROM telemetry_topic),
decoded AS (
    SELECT *, {iso_time(text("@timestamp"))} AS event_ts, {text("stream")} AS stream,
           {text("grid")} AS grid, {text("source")} AS source, {text("n")} AS station,
           {text("d")} AS d, {text("source_ts_raw")} AS source_ts_raw,
           {text("ingest_ts")} AS ingest_ts, {number("frequency_hz")} AS frequency_hz,
           {number("deviation_hz")} AS deviation_hz, {number("phase_deg")} AS phase_deg,
           {number("abs_deviation_mhz")} AS abs_deviation_mhz, {number("dt")} AS dt
    FROM records),
telemetry AS (SELECT * FROM decoded WHERE stream = 'telemetry')"""

ALERTS_CTE = f"""
alert_records AS (
    SELECT *, {json_object("payload")} AS j FROM (SELECT DISTINCT * FROM alert_topic)),
alerts AS (
    SELECT *, concat_ws('-', topic, partition_no, offset_no) AS doc_id,
           {iso_time(text("@timestamp"))} AS event_ts,
           {iso_time(text("alert_generated_at"))} AS alert_generated_at,
           {text("event_type")} AS event_type, {text("detector")} AS detector,
           {text("alert_type")} AS alert_type, {text("reason")} AS reason,
           {int32("severity")} AS severity, {text("grid")} AS grid, {text("station")} AS station,
           {text("source")} AS source, {number("raw/p_anom")} AS p_anom
    FROM alert_records)"""

COLLECTED_CTE = f"""
lines AS (SELECT *, {json_object("line_text")} AS j FROM collector_lines),
collected AS (
    SELECT *, {source_clock(text("z"))} AS source_ts, nullif({text("n")}, '') AS station,
           coalesce({number("f_864")}, {number("f2")}, {number("f1")}) AS collector_hz
    FROM lines)"""

POSITIONS_CTE = """
positions AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_no
        ORDER BY committed_at DESC, next_offset DESC) = 1)"""

READINGS_CTE = """
readings AS (
    SELECT station, event_ts, max(frequency_hz) AS f FROM telemetry_history
    WHERE station IS NOT NULL AND event_ts IS NOT NULL AND frequency_hz BETWEEN 45 AND 55
    GROUP BY ALL)"""
