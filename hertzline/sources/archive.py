"""The telemetry archive, partitioned by day."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline.functions.times import collect_distinct_dates, utc_date
from hertzline.schemas import HISTORY_SCHEMA
from hertzline.sources.folders import Folder
from hertzline.sources.tables import DAY_COLUMN, DailyTable

_MISPARTITIONED = "_misfiled"


def open_archive(path: str) -> DailyTable:
    """Open the archive at ``path``."""
    return DailyTable(path, HISTORY_SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all history rows from either a partitioned archive or unpartitioned Parquet files."""
    archive = open_archive(path)
    if archive.exists(spark):
        return archive.read(spark)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def record_mispartitioned_days(df: DataFrame, path: str) -> None:
    """Before importing external rows, mark partitions that will hold timestamps from other dates.

    The library's own jobs always partition rows by the UTC date of ``event_ts``.
    """
    mispartitioned_df = df.filter(~F.col(DAY_COLUMN).eqNullSafe(utc_date("event_ts")))
    for day in collect_distinct_dates(mispartitioned_df, F.col(DAY_COLUMN)) - {None}:
        (Folder(df.sparkSession, path) / _MISPARTITIONED / day.isoformat()).create()


def read_near_events(
    events_df: DataFrame, path: str, tolerance: timedelta = timedelta(0)
) -> DataFrame:
    """Read only the partitions that may hold rows within ``tolerance`` of an input ``event_ts``.

    ``tolerance`` must be less than 12 hours.
    """
    date_bounds = (
        utc_date(F.col("event_ts") + offset) for offset in (-tolerance, tolerance)
    )
    markers = (Folder(events_df.sparkSession, path) / _MISPARTITIONED).children()
    days = {
        None,
        *collect_distinct_dates(events_df, *date_bounds),
        *(date.fromisoformat(marker.name) for marker in markers),
    }
    return open_archive(path).read(events_df.sparkSession, days)


def days_between(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def read_time_range(
    spark: SparkSession, path: str, since: datetime, until: datetime
) -> DataFrame:
    """Read archived rows with ``since <= event_ts < until``. Naive datetimes are treated as UTC.

    A timestamp filter alone would scan every partition, so dates are passed for partition pruning.
    """
    since, until = (
        ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)
        for ts in (since, until)
    )
    days = days_between(since.date(), (until - timedelta.resolution).date())
    event_ts = F.col("event_ts")
    return (
        open_archive(path)
        .read(spark, days)
        .filter((event_ts >= since) & (event_ts < until))
    )
