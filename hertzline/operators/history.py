"""Data quality checks for the archive, and deduplication of the rows merged into it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hertzline.functions.columns import all_of, all_not_null, with_columns_once
from hertzline.functions.numbers import floor_div, is_finite
from hertzline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    iso_time,
    micros_between,
    seconds_between,
    utc_date,
)
from hertzline.operators.joins import join_lookup
from hertzline.operators.readings import (
    DEFAULT_THRESHOLDS,
    MAX_GAP_SEC,
    POLL_SEC,
    deviation,
    is_plausible,
)
from hertzline.operators.runs import aggregate_slot_spans
from hertzline.operators.telemetry import MEASUREMENT_COLUMNS, history_rows
from hertzline.schemas import HISTORY_SCHEMA, LOG_ORDER_COLUMNS

# Rows that match on these columns come from the same poll.
DEDUP_KEYS = ["station", "event_ts", "ingest_ts"]
CONSISTENCY_TOLERANCE_HZ = 1e-6
MAX_UTC_OFFSET_HOURS = 14


def is_complete() -> Column:
    """Check that a row has an event time, a station and all measurements. Never null."""
    has_required = all_not_null("event_ts", "station", *MEASUREMENT_COLUMNS)
    return has_required & all_of(is_finite(name) for name in MEASUREMENT_COLUMNS)


def ingest_lag_sec() -> Column:
    """Return the seconds from event time to ingestion time, or null if either is unknown."""
    return seconds_between("event_ts", iso_time("ingest_ts"))


def clock_lead_hours() -> Column:
    """Return the whole hours by which an event time recorded in local time is ahead of ingestion.

    Null for all other rows. A clock that is behind is indistinguishable from late-arriving data.
    """
    hour_micros = SECONDS_PER_HOUR * MICROS_PER_SECOND
    lead_hours = floor_div(
        micros_between(iso_time("ingest_ts"), "event_ts") + hour_micros // 2,
        hour_micros,
    )
    return F.when(lead_hours.between(1, MAX_UTC_OFFSET_HOURS), lead_hours)


def with_repaired_clocks(history: DataFrame) -> DataFrame:
    """Convert local event times to UTC and fix ``event_date``. ``lead_hours`` marks those rows."""
    lead_hours = F.col("lead_hours")
    utc_ts = F.timestamp_micros(
        F.unix_micros("event_ts") - lead_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    repairs = {"event_ts": utc_ts, "event_date": utc_date(utc_ts)}
    return with_columns_once(history, {"lead_hours": clock_lead_hours()}).withColumns(
        {name: F.coalesce(repaired, name) for name, repaired in repairs.items()}
    )


def extract_deduplicated_rows(log: DataFrame) -> DataFrame:
    """Convert a telemetry log to archive rows, keeping the first record per deduplication key."""
    value_columns = [name for name in HISTORY_SCHEMA.names if name not in DEDUP_KEYS]
    return (
        history_rows(log, *LOG_ORDER_COLUMNS)
        .groupBy(*DEDUP_KEYS)
        .agg(
            F.min_by(F.struct(*value_columns), F.struct(*LOG_ORDER_COLUMNS)).alias(
                "first"
            )
        )
        .select(*DEDUP_KEYS, "first.*")
    )


def find_new_rows(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the incoming rows whose deduplication key is not yet in the history."""
    existing_keys = history.select(*DEDUP_KEYS).distinct()
    return join_lookup(incoming, existing_keys, DEDUP_KEYS, "left_anti")


def summarize_days(df: DataFrame) -> DataFrame:
    """Compute daily row, station and file counts and time ranges. Requires ``file_name``."""
    file_stats = df.groupBy("event_date", "file_name", "station").agg(
        F.count("*").alias("row_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return file_stats.groupBy("event_date").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("station").alias("stations"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_distinct("file_name").alias("files"),
    )


def compute_daily_quality(history: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per stored date and source."""
    frequency = F.col("frequency_hz")
    reported_deviation = F.col("deviation_hz")
    is_mismatch = (
        F.abs(deviation(frequency) - reported_deviation) > CONSISTENCY_TOLERANCE_HZ
    )
    defect_conditions = {
        "incomplete": ~is_complete(),
        "implausible": is_finite(frequency) & ~is_plausible(frequency),
        "inconsistent": is_finite(frequency)
        & is_finite(reported_deviation)
        & is_mismatch,
        "stale": F.col("lag_sec") > DEFAULT_THRESHOLDS.stale_sec,
        "clock_ahead": F.col("lag_sec") < -DEFAULT_THRESHOLDS.stale_sec,
    }
    distinct_rows = history.groupBy(*HISTORY_SCHEMA.names).agg(
        F.count("*").alias("copies")
    )
    return (
        with_columns_once(distinct_rows, {"lag_sec": ingest_lag_sec()})
        .groupBy("event_date", "source")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated"),
            *(
                F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
                for name, condition in defect_conditions.items()
            ),
        )
    )


def compute_daily_coverage(history: DataFrame) -> DataFrame:
    """Compute polling slot coverage and gaps per station and day, including days with no data."""
    valid_rows = history.filter(all_not_null("station", "event_ts"))
    slots = aggregate_slot_spans(valid_rows, ["station"], "event_ts", POLL_SEC)
    day_window = Window.partitionBy("station", "event_date").orderBy("slot")
    gap_sec = seconds_between(F.lag("end_ts").over(day_window), "start_ts")
    active_days = (
        slots.withColumn("event_date", utc_date("start_ts"))
        .withColumn("gap_sec", F.when(gap_sec > MAX_GAP_SEC, gap_sec))
        .groupBy("station", "event_date")
        .agg(
            F.count("*").alias("filled_slots"),
            F.count("gap_sec").alias("gaps"),
            F.max("gap_sec").alias("longest_gap_sec"),
        )
    )
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("station").orderBy("event_date")
    )
    is_active = F.col("day") == F.col("event_date")
    filled_slots = F.when(is_active, F.col("filled_slots")).otherwise(0)
    return (
        active_days.withColumn(
            "silent_until", F.coalesce(F.date_sub(next_active_date, 1), "event_date")
        )
        .withColumn("day", F.explode(F.sequence("event_date", "silent_until")))
        .select(
            "station",
            F.col("day").alias("event_date"),
            filled_slots.alias("filled_slots"),
            (filled_slots / (SECONDS_PER_DAY // POLL_SEC)).alias("coverage"),
            F.when(is_active, F.col("gaps")).otherwise(0).alias("gaps"),
            F.when(is_active, F.col("longest_gap_sec")).alias("longest_gap_sec"),
        )
    )
