"""Helpers for building small test inputs and comparing results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import duckdb

from hertzline.plans.catalog import discover_queries
from hertzline.schemas import (
    HISTORY_SCHEMA,
    LOG_RECORD_SCHEMA,
    POLL_SCHEMA,
    create_local_df,
)
from hertzline.sources.dataset import TABLES, table_path

BASE_TIME = datetime(2024, 3, 1, 12, tzinfo=UTC)
MAX_CONCURRENT_QUERIES = 6

# On small tables, generated code is too short-lived to benefit from the optimizing JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def at(seconds):
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_df(spark, schema, records):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return create_local_df(
        spark, ([row.get(name) for name in schema.names] for row in records), schema
    )


def rows(result):
    """Collect a DataFrame or Arrow table as a list of dicts, with timestamps in UTC."""
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in _collect_rows(result)
    ]


def _collect_rows(result):
    return (result.toArrow() if hasattr(result, "toArrow") else result).to_pylist()


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def values(df, *columns):
    """Return sorted values for one column, or sorted tuples for multiple columns."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in rows(df.select(*columns))), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def _sort_key(row):
    def key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(key, row))


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal within float tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    actual, expected = (
        sorted((tuple(row[name] for name in columns) for row in records), key=_sort_key)
        for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def telemetry(seconds=0, frequency=50.0, station="A", **changes):
    """Build a valid telemetry JSON payload, with optional field overrides."""
    record = {
        "@timestamp": at(seconds).isoformat(),
        "ingest_ts": at(seconds).isoformat(),
        "stream": "telemetry",
        "grid": "west",
        "n": station,
        "phase_deg": 10.0,
        "dt": 1.0,
        "frequency_hz": frequency,
        "deviation_hz": frequency - 50,
    }
    return json.dumps(record | changes)


def alert(seconds=0, station="A", **changes):
    """Build a valid alert JSON payload, with optional field overrides."""
    record = {
        "@timestamp": at(seconds).isoformat(),
        "alert_generated_at": at(seconds + 1).isoformat(),
        "detector": "spark_ml",
        "alert_type": "FREQ_ANOMALY_ML",
        "severity": 2,
        "station": station,
        "raw": {"frequency_hz": 50.03, "p_anom": 0.7},
    }
    return json.dumps(record | changes)


def log(spark, arrivals, first_offset=0, topic="frequency.telemetry"):
    """Create a DataFrame of log records from (arrival second, payload) pairs."""
    records = [
        (topic, 0, offset, at(seconds), payload)
        for offset, (seconds, payload) in enumerate(arrivals, start=first_offset)
    ]
    return create_local_df(spark, records, LOG_RECORD_SCHEMA)


def polls(spark, messages, first_id=0):
    """Create a DataFrame of polls from a single poller at ten-second intervals."""
    records = [
        (poll_id, at(10 * poll_id), "poller", "feed", message)
        for poll_id, message in enumerate(messages, start=first_id)
    ]
    return create_local_df(spark, records, POLL_SCHEMA)


def history_row(seconds=0, frequency=50.0, station="A", **changes):
    """Build a valid archive row, with optional column overrides."""
    row = {
        "event_ts": at(seconds),
        "event_date": at(seconds).date(),
        "grid": "west",
        "station": station,
        "frequency_hz": frequency,
        "deviation_hz": frequency - 50,
        "dev_abs_hz": abs(frequency - 50),
        "abs_deviation_mhz": abs(frequency - 50) * 1000,
        "phase_deg": 10.0,
        "dt": 1.0,
        "ingest_ts": at(seconds).isoformat(),
    }
    return row | changes


def history(spark, records):
    """Create a DataFrame of archive rows from dicts."""
    return make_df(spark, HISTORY_SCHEMA, records)


class Dataset:
    """A directory of Parquet tables, accessible through named Spark queries and DuckDB."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self._results = {}
        self._duckdb = duckdb.connect()
        for name in TABLES:
            self._duckdb.read_parquet(table_path(folder, name)).create_view(name)

    def run(self, names):
        """Run named queries concurrently, since one query on small tables leaves most cores idle."""
        with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            for name in names:
                if name not in self._results:
                    self._results[name] = pool.submit(self._rows_of, name)

    def _rows_of(self, name):
        return rows(discover_queries()[name](self.spark, self.folder))

    def query(self, name):
        """Return the rows of a named query, caching the result after the first run."""
        self.run([name])
        return self._results[name].result()

    def sql(self, statement):
        """Execute a DuckDB statement and return its rows."""
        return rows(self._duckdb.sql(statement).to_arrow_table())

    def table(self, name):
        """Return all rows of a table."""
        return self.sql(f"SELECT * FROM {name}")
