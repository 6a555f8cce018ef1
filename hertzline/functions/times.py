"""Timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.functions.columns import ColumnOrName, column
from hertzline.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# ISO 8601 with optional fraction and zone, and the station format dd.MM.yyyy HH:mm:ss.
ISO_LOCAL = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
ISO_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
SOURCE_TIMESTAMP_PATTERN = r"\A(\d\d)\.(\d\d)\.(?!0000)(\d{4}) (\d\d:\d\d:\d\d)\z"


def iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    text = column(text)
    return (
        F.when(text.rlike(rf"\A{ISO_LOCAL}{ISO_ZONE}\z"), text)
        .when(text.rlike(rf"\A{ISO_LOCAL}\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp_ltz")
    )


def source_clock(text: ColumnOrName) -> Column:
    """Parse a station timestamp in ``dd.MM.yyyy HH:mm:ss`` format; null if invalid."""
    iso_text = F.regexp_replace(text, SOURCE_TIMESTAMP_PATTERN, "$3-$2-$1T$4Z")
    return F.when(
        column(text).rlike(SOURCE_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ltz")
    )


def slot(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return floor_div(F.unix_micros(time), bucket_seconds * MICROS_PER_SECOND)


def floor_time(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return F.timestamp_seconds(slot(time, bucket_seconds) * bucket_seconds)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(time, SECONDS_PER_DAY).cast("int"))


def utc_hour(time: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(slot(time, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact difference ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def format_iso_timestamp(time: ColumnOrName, fraction_digits: int) -> Column:
    """Format a timestamp as ISO 8601 with a Z suffix, truncated to the given fractional digits."""

    def format_part(unit_micros: int, base: int) -> Column:
        value = F.pmod(floor_div(F.unix_micros(time), unit_micros), F.lit(base))
        return F.lpad(value.cast("string"), len(str(base - 1)), "0")

    units = [(SECONDS_PER_HOUR, 24), (SECONDS_PER_MINUTE, 60), (1, 60)]
    time_str = F.concat_ws(
        ":", *(format_part(unit * MICROS_PER_SECOND, base) for unit, base in units)
    )
    if fraction_digits:
        base = 10**fraction_digits
        time_str = F.concat_ws(
            ".", time_str, format_part(MICROS_PER_SECOND // base, base)
        )
    return F.concat(utc_date(time).cast("string"), F.lit("T"), time_str, F.lit("Z"))


class TimeRange(NamedTuple):
    """The bounds of a time range, as timestamp literals."""

    first: Column
    last: Column


def collect_time_range(df: DataFrame, time: str) -> TimeRange | None:
    """Collect the min and max timestamps as literals that scans can use for file skipping."""
    bounds = df.agg(F.min(F.unix_micros(time)), F.max(F.unix_micros(time))).first()
    if bounds[0] is None:
        return None
    return TimeRange(*(F.timestamp_micros(F.lit(micros)) for micros in bounds))


def collect_distinct_dates(df: DataFrame, *date_cols: Column) -> set[date | None]:
    """Collect the distinct dates in the given columns, for partition pruning."""
    return {
        day for (day,) in df.select(F.explode(F.array(*date_cols))).distinct().collect()
    }
