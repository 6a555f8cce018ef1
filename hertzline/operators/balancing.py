"""Power balance metrics from grid frequency. All functions take the output of ``compute_grid_levels``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hertzline.functions.columns import all_not_null
from hertzline.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    floor_time,
    seconds_between,
    utc_date,
)
from hertzline.operators.readings import DEFAULT_THRESHOLDS, POLL_SEC


def compute_clock_drift(levels: DataFrame) -> DataFrame:
    """Compute the daily and cumulative drift of a grid-synchronous clock, in seconds gained.

    Only time in which at least one station reported (``covered_sec``) is included.
    """
    drift_sec = F.sum("level_mhz") * POLL_SEC / (DEFAULT_THRESHOLDS.nominal_hz * 1000)
    cumulative_window = Window.partitionBy("grid").orderBy("event_date")
    return (
        levels.groupBy("grid", utc_date("slot_start").alias("event_date"))
        .agg(
            (F.count("*") * POLL_SEC).alias("covered_sec"), drift_sec.alias("drift_sec")
        )
        .withColumn("total_drift_sec", F.sum("drift_sec").over(cumulative_window))
    )


def compute_reserve_activation(
    levels: DataFrame, deadband_mhz: int = 10, full_activation_mhz: int = 200
) -> DataFrame:
    """Compute the required primary reserve activation per 15-minute interval.

    Outside the deadband, activation is proportional to the deviation and capped at full power.
    Feed-in and absorbed energy are expressed in seconds at full power.
    """
    level = F.col("level_mhz")
    activation = F.when(F.abs(level) <= deadband_mhz, 0.0).otherwise(
        F.least(F.abs(level) / full_activation_mhz, F.lit(1.0))
    )
    return levels.groupBy(
        "grid",
        floor_time("slot_start", SECONDS_PER_QUARTER_HOUR).alias("quarter_start"),
    ).agg(
        (F.count("*") * POLL_SEC).alias("covered_sec"),
        (F.sum(F.when(level < 0, activation).otherwise(0.0)) * POLL_SEC).alias(
            "feed_in_sec"
        ),
        (F.sum(F.when(level > 0, activation).otherwise(0.0)) * POLL_SEC).alias(
            "absorb_sec"
        ),
        F.max(activation).alias("peak_share"),
    )


def compute_hour_change_steps(
    levels: DataFrame, half_window_sec: int = 300
) -> DataFrame:
    """Compare the mean deviation before and after each hour boundary, when trading schedules change.

    A boundary is included only if the grid has observations on both sides of it.
    """
    nearest_hour = floor_time(
        F.timestamp_seconds(F.unix_seconds("slot_start") + SECONDS_PER_HOUR // 2),
        SECONDS_PER_HOUR,
    )
    offset_sec = seconds_between("hour_start", "slot_start")
    return (
        levels.withColumn("hour_start", nearest_hour)
        .filter((offset_sec >= -half_window_sec) & (offset_sec < half_window_sec))
        .groupBy("grid", "hour_start")
        .agg(
            F.avg(F.when(offset_sec < 0, F.col("level_mhz"))).alias("before_mhz"),
            F.avg(F.when(offset_sec >= 0, F.col("level_mhz"))).alias("after_mhz"),
        )
        .filter(all_not_null("before_mhz", "after_mhz"))
        .withColumn("step_mhz", F.col("after_mhz") - F.col("before_mhz"))
    )
