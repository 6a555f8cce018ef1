"""Reports that compare or aggregate a grid's stations. All take ``get_grid_readings`` output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hertzline.functions.times import (
    SECONDS_PER_MINUTE,
    SECONDS_PER_QUARTER_HOUR,
    floor_time,
    slot,
    utc_hour,
)
from hertzline.operators.joins import join_lookup
from hertzline.operators.readings import (
    DEFAULT_THRESHOLDS,
    POLL_SEC,
    deviation,
    level_mhz,
)
from hertzline.operators.sequences import cumulative_window

_GRID_SLOT_KEYS = ["grid", "slot"]


def compute_deviation_histogram(readings: DataFrame, bin_mhz: int = 5) -> DataFrame:
    """Compute a histogram of the signed deviation per grid."""
    level = level_mhz(F.col("frequency_hz"))
    grid_window = Window.partitionBy("grid")
    total_count = F.sum("readings").over(grid_window)
    cumulative_count = F.sum("readings").over(
        cumulative_window(grid_window.orderBy("bin_start_mhz"))
    )
    return (
        readings.groupBy(
            "grid", (level - F.pmod(level, F.lit(bin_mhz))).alias("bin_start_mhz")
        )
        .agg(F.count("*").alias("readings"))
        .withColumn("share", F.col("readings") / total_count)
        .withColumn("cumulative_share", cumulative_count / total_count)
    )


def compute_time_of_day_profile(readings: DataFrame) -> DataFrame:
    """Compute each grid's frequency statistics and warning rate per quarter hour of the day."""
    deviation_hz = deviation(F.col("frequency_hz"))
    quarter_hour_totals = readings.groupBy(
        "grid", floor_time("event_ts", SECONDS_PER_QUARTER_HOUR).alias("start")
    ).agg(
        F.count("*").alias("readings"),
        F.sum("frequency_hz").alias("frequencies"),
        F.sum(deviation_hz * deviation_hz).alias("squares"),
        F.count_if(F.abs(deviation_hz) >= DEFAULT_THRESHOLDS.dev_warn).alias(
            "warnings"
        ),
    )
    quarter_no = (
        F.pmod(slot("start", SECONDS_PER_QUARTER_HOUR), F.lit(4))
        .cast("int")
        .alias("quarter_no")
    )
    reading_count = F.sum("readings")
    return quarter_hour_totals.groupBy(
        "grid", utc_hour("start").alias("hour"), quarter_no
    ).agg(
        reading_count.alias("readings"),
        F.count("*").alias("days"),
        (F.sum("frequencies") / reading_count).alias("mean_hz"),
        F.sqrt(F.sum("squares") / reading_count).alias("rms_deviation_hz"),
        (F.sum("warnings") / reading_count).alias("warn_share"),
    )


def _compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``size``, ``least``, exact ``median`` and ``greatest`` per key.

    Rows are pre-aggregated by value, so the per-key sort runs on a histogram whose size depends
    on the sensor resolution rather than the number of stations.
    """
    key_window = Window.partitionBy(*keys)
    value_counts = df.groupBy(*keys, value_col).count()
    cumulative_counts = value_counts.withColumns(
        {
            "reached": F.sum("count").over(
                cumulative_window(key_window.orderBy(value_col))
            ),
            "size": F.sum("count").over(key_window),
        }
    )
    lower_median = F.min(
        F.when(2 * F.col("reached") >= F.col("size"), F.col(value_col))
    )
    upper_median = F.min(F.when(2 * F.col("reached") > F.col("size"), F.col(value_col)))
    return cumulative_counts.groupBy(*keys).agg(
        F.max("size").alias("size"),
        F.min(value_col).alias("least"),
        ((lower_median + upper_median) / 2).alias("median"),
        F.max(value_col).alias("greatest"),
    )


def find_grid_wide_disturbances(
    readings: DataFrame, min_stations: int = 2
) -> DataFrame:
    """Find the minutes in which most of a grid's reporting stations had a critical deviation."""
    minute_keys = ["grid", "minute_start"]
    minute_readings = readings.withColumn(
        "minute_start", floor_time("event_ts", SECONDS_PER_MINUTE)
    )
    is_critical = F.abs(deviation(F.col("frequency_hz"))) >= DEFAULT_THRESHOLDS.dev_crit
    affected_count = F.col("affected_stations")
    disturbances = (
        minute_readings.groupBy(*minute_keys, "station")
        .agg(F.bool_or(is_critical).alias("affected"))
        .groupBy(*minute_keys)
        .agg(
            F.count("*").alias("reporting_stations"),
            F.count_if("affected").alias("affected_stations"),
        )
        .filter(
            (affected_count >= min_stations)
            & (2 * affected_count > F.col("reporting_stations"))
        )
    )
    return disturbances.join(
        _compute_order_statistics(minute_readings, minute_keys, "frequency_hz"),
        minute_keys,
    ).select(
        *disturbances.columns,
        F.col("least").alias("min_hz"),
        F.col("median").alias("median_hz"),
        F.col("greatest").alias("max_hz"),
    )


def _get_first_level_per_slot(readings: DataFrame) -> DataFrame:
    """Return each station's first ``level`` in each polling slot."""
    return readings.groupBy(
        "grid", slot("event_ts", POLL_SEC).alias("slot"), "station"
    ).agg(level_mhz(F.min_by("frequency_hz", "event_ts")).alias("level"))


def compute_grid_levels(readings: DataFrame) -> DataFrame:
    """Compute each grid's deviation, ``level_mhz``, per polling slot starting at ``slot_start``.

    Uses the median across the grid's stations, which is robust to a few faulty ones.
    """
    return _compute_order_statistics(
        _get_first_level_per_slot(readings), _GRID_SLOT_KEYS, "level"
    ).select(
        "grid",
        F.timestamp_seconds(F.col("slot") * POLL_SEC).alias("slot_start"),
        F.col("median").alias("level_mhz"),
    )


def compute_station_bias(readings: DataFrame, min_stations: int = 3) -> DataFrame:
    """Compute each station's mean offset from its grid's median in the same polling slot."""
    station_levels = _get_first_level_per_slot(readings)
    medians = _compute_order_statistics(
        station_levels, _GRID_SLOT_KEYS, "level"
    ).filter(F.col("size") >= min_stations)
    offset = F.col("level") - F.col("median")
    return (
        join_lookup(station_levels, medians, _GRID_SLOT_KEYS, "inner")
        .groupBy("grid", "station")
        .agg(
            F.count("*").alias("slots"),
            F.avg(offset).alias("bias_mhz"),
            F.avg(F.abs(offset)).alias("mean_abs_offset_mhz"),
        )
    )
