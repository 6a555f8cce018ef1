"""Per-station time series reports, all built on the output of ``get_station_readings``."""

import sys
from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hertzline.functions.numbers import floor_div
from hertzline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    micros_between,
    seconds_between,
    utc_date,
)
from hertzline.operators.measures import Measures, min_measure, row_count
from hertzline.operators.readings import (
    DEFAULT_THRESHOLDS,
    MAX_GAP_SEC,
    POLL_SEC,
    deviation,
    classify_frequency,
    is_out_of_band,
    level_mhz,
)
from hertzline.operators.runs import find_runs
from hertzline.operators.sequences import with_bounded_window_columns

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAINS = {
    "minute": SECONDS_PER_MINUTE,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
}
TRIM_SIGMAS = 3


def to_periods(readings_df: DataFrame) -> DataFrame:
    """Convert each reading to a single-reading period, as input for ``roll_up``."""
    stat_cols = ("min_hz", "max_hz", "mean_hz", "first_hz", "last_hz")
    return readings_df.select(
        "station",
        F.col("event_ts").alias("period_start"),
        F.lit(1).alias("readings"),
        *(F.col("frequency_hz").alias(name) for name in stat_cols),
    )


def roll_up(periods_df: DataFrame, grain: str) -> DataFrame:
    """Aggregate finer periods to the given grain, weighting every reading equally."""
    return (
        periods_df.withColumnRenamed("period_start", "part_start")
        .groupBy(
            "station", floor_time("part_start", GRAINS[grain]).alias("period_start")
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_hz").alias("min_hz"),
            F.max("max_hz").alias("max_hz"),
            (F.sum(F.col("mean_hz") * F.col("readings")) / F.sum("readings")).alias(
                "mean_hz"
            ),
            F.min_by("first_hz", "part_start").alias("first_hz"),
            F.max_by("last_hz", "part_start").alias("last_hz"),
        )
        .select(F.lit(grain).alias("grain"), "*")
    )


def compute_band_compliance(readings_df: DataFrame) -> DataFrame:
    """Compute the seconds spent in each state per station and day.

    A reading's duration is the time until the next reading, capped at ``MAX_GAP_SEC``. A station's
    final reading has zero duration.
    """
    max_gap_micros = MAX_GAP_SEC * MICROS_PER_SECOND
    states = ("normal", "warning", "critical", "out_of_band")

    def compute_duration(window: WindowSpec) -> dict[str, Column]:
        micros_to_next = micros_between("event_ts", F.lead("event_ts").over(window))
        return {
            "micros": F.least(
                F.coalesce(micros_to_next, F.lit(0)), F.lit(max_gap_micros)
            )
        }

    daily_df = (
        with_bounded_window_columns(
            readings_df, ["station"], "event_ts", compute_duration, ahead=1
        )
        .withColumn("state", classify_frequency(F.col("frequency_hz")))
        .groupBy("station", utc_date("event_ts").alias("event_date"))
        .agg(
            *(
                F.sum(
                    F.when(F.col("state") == state, F.col("micros")).otherwise(0)
                ).alias(state)
                for state in states
            ),
        )
    )
    total_micros = sum(map(F.col, states))
    return daily_df.select(
        "station",
        "event_date",
        *((F.col(state) / MICROS_PER_SECOND).alias(f"{state}_sec") for state in states),
        F.try_divide(total_micros - F.col("out_of_band"), total_micros).alias(
            "in_band_share"
        ),
    )


def regular_series(readings_df: DataFrame, tick_sec: int = POLL_SEC) -> DataFrame:
    """Resample each station to evenly spaced ticks, interpolating linearly between continuous readings.

    ``span_sec`` is the time between the two readings, or 0 for a reading exactly on the tick.
    """
    tick = F.col("tick")
    start = F.unix_micros("event_ts")
    end = F.unix_micros("next.event_ts")
    tick_micros = tick_sec * MICROS_PER_SECOND
    frequency = F.col("frequency_hz")

    def get_next_reading(window: WindowSpec) -> dict[str, Column]:
        return {"next": F.lead(F.struct("event_ts", "frequency_hz")).over(window)}

    valid_until = F.when(
        end - start <= MAX_GAP_SEC * MICROS_PER_SECOND, end - 1
    ).otherwise(start)
    tick_indices = F.explode(
        F.sequence(floor_div(start, tick_micros), floor_div(valid_until, tick_micros))
    )
    delta_hz = (F.col("next.frequency_hz") - frequency) * (tick - start) / (end - start)
    return (
        with_bounded_window_columns(
            readings_df, ["station"], "event_ts", get_next_reading, ahead=1
        )
        .withColumn("tick", tick_indices)
        .withColumn("tick", tick * tick_micros)
        .filter(tick >= start)
        .select(
            "station",
            F.timestamp_micros(tick).alias("tick_ts"),
            F.when(tick > start, frequency + delta_hz)
            .otherwise(frequency)
            .alias("frequency_hz"),
            (F.when(tick > start, end - start).otherwise(0) / MICROS_PER_SECOND).alias(
                "span_sec"
            ),
        )
    )


def _find_continuous_runs(
    readings_df: DataFrame, state: Column, measures: Measures, keep: Column
) -> DataFrame:
    runs_df = find_runs(
        readings_df.withColumn("micros", F.unix_micros("event_ts")),
        keys=["station"],
        order=["micros"],
        state=state,
        measures={"readings": row_count(), **measures},
        max_gap=F.lit(MAX_GAP_SEC * MICROS_PER_SECOND),
        keep=keep,
    )
    start = F.timestamp_micros("first_micros")
    end = F.timestamp_micros("last_micros")
    return runs_df.withColumns({"start_ts": start, "end_ts": end})


def find_stuck_runs(
    readings_df: DataFrame, longer_than: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find runs in which a station kept reporting exactly the same frequency."""
    duration_micros = F.col("last_micros") - F.col("first_micros")
    is_stuck = duration_micros > longer_than // timedelta(microseconds=1)
    return _find_continuous_runs(
        readings_df, F.col("frequency_hz"), {}, is_stuck
    ).select(
        "station",
        "start_ts",
        "end_ts",
        "readings",
        F.col("state").alias("frequency_hz"),
    )


def find_excursions(readings_df: DataFrame) -> DataFrame:
    """Find runs of critical deviation in one direction, each with its peak."""
    frequency = F.col("frequency_hz")
    is_high = deviation(frequency) >= DEFAULT_THRESHOLDS.dev_crit
    is_low = deviation(frequency) <= -DEFAULT_THRESHOLDS.dev_crit
    peak = F.struct(
        F.when(is_high, -frequency).otherwise(frequency).alias("mildness"),
        F.col("event_ts").alias("peak_ts"),
        frequency.alias("peak_hz"),
    )
    direction = F.when(is_high, "high").when(is_low, "low")
    excursions_df = _find_continuous_runs(
        readings_df,
        direction,
        {"peak": min_measure(F.when(is_high | is_low, peak))},
        F.col("state").isNotNull(),
    )
    return excursions_df.select(
        "station",
        "start_ts",
        "end_ts",
        F.col("state").alias("direction"),
        "readings",
        "peak.peak_hz",
        "peak.peak_ts",
        is_out_of_band(F.col("peak.peak_hz")).alias("left_band"),
    )


def count_hysteresis_warnings(
    readings_df: DataFrame,
    release_thresholds_hz: Sequence[float] = (0.02, 0.015, 0.01, 0.005),
) -> DataFrame:
    """Count warnings per station if each stayed active until the deviation fell below a release threshold.

    All thresholds are evaluated in one pass, since only the minimum absolute deviation between two
    runs above the warning threshold matters. Stations that never raise a warning are omitted.
    """
    abs_deviation = F.abs(deviation(F.col("frequency_hz")))
    is_warning = F.col("state")
    runs_df = find_runs(
        readings_df,
        keys=["station"],
        order=["event_ts"],
        state=abs_deviation >= DEFAULT_THRESHOLDS.dev_warn,
        measures={"calmest": min_measure(abs_deviation)},
    )

    def count_warnings(release_hz: float) -> Column:
        is_released = ~is_warning & (F.col("calmest") < release_hz)
        warnings_after_release = F.count_if(
            is_released & F.col("next_event_ts").isNotNull()
        )
        initial_warning = (~F.min_by(is_released, "first_event_ts")).cast("long")
        warning_count = (warnings_after_release + initial_warning).alias("warnings")
        return F.struct(F.lit(release_hz).alias("release_hz"), warning_count)

    return (
        runs_df.groupBy("station")
        .agg(
            F.bool_or(is_warning).alias("warns"),
            F.array(*map(count_warnings, release_thresholds_hz)).alias("trials"),
        )
        .filter("warns")
        .select("station", F.inline("trials"))
    )


def find_steepest_ramps(readings_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Find each day's ``top_n`` fastest frequency changes between a station's consecutive readings."""

    def compute_change(window: WindowSpec) -> dict[str, Column]:
        return {
            "start_ts": F.lag("end_ts").over(window),
            "change_mhz": F.col("level") - F.lag("level").over(window),
        }

    levels_df = readings_df.select(
        "station",
        F.col("event_ts").alias("end_ts"),
        level_mhz(F.col("frequency_hz")).alias("level"),
    )
    elapsed_sec = seconds_between("start_ts", "end_ts")
    # Spark applies the row_number limit before the shuffle, so no task sorts an entire day.
    rank_window = Window.partitionBy("event_date").orderBy(
        F.abs("rate_mhz_per_sec").desc(), "end_ts", "station"
    )
    return (
        with_bounded_window_columns(
            levels_df, ["station"], "end_ts", compute_change, back=1
        )
        .filter(elapsed_sec.between(1, MAX_GAP_SEC) & (F.col("change_mhz") != 0))
        .withColumn("event_date", utc_date("end_ts"))
        .withColumn("rate_mhz_per_sec", F.col("change_mhz") / elapsed_sec)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "event_date",
            "place",
            "station",
            "start_ts",
            "end_ts",
            "change_mhz",
            "rate_mhz_per_sec",
        )
    )


def _sigma_clip(histograms: pa.Array) -> pa.Array:
    """Apply iterative sigma clipping to each histogram.

    Each result holds the number of iterations that removed a level, then the count, sum, min and
    max of the inliers. The inequality is cross-multiplied so that it uses arbitrary-precision
    integers and is exact at the threshold.
    """
    results = []
    for bins in histograms.to_pylist():
        iterations = 0
        while True:
            count = sum(bin_count for _, bin_count in bins)
            total = sum(level * bin_count for level, bin_count in bins)
            sum_squares = sum(level * level * bin_count for level, bin_count in bins)
            threshold = TRIM_SIGMAS**2 * (count * sum_squares - total * total)
            inliers = [
                entry for entry in bins if (count * entry[0] - total) ** 2 <= threshold
            ]
            if len(inliers) == len(bins):
                break
            bins, iterations = inliers, iterations + 1
        results.append([iterations, count, total, min(bins)[0], max(bins)[0]])
    return pa.array(results, pa.list_(pa.int64()))


def compute_normal_bands(readings_df: DataFrame) -> DataFrame:
    """Compute each station's normal range of levels by sigma clipping until no outliers remain.

    Clipping runs on a histogram. Plausible frequencies have only 10,001 levels, so its size is
    bounded regardless of the number of readings.
    """
    histograms_df = (
        readings_df.groupBy("station", level_mhz(F.col("frequency_hz")).alias("level"))
        .count()
        .groupBy("station")
        .agg(
            F.sum("count").alias("readings"),
            F.map_from_entries(F.collect_list(F.struct("level", "count"))).alias(
                "histogram"
            ),
        )
    )
    iterations, inlier_count, inlier_sum, min_level, max_level = (
        F.get("band", i) for i in range(5)
    )
    return histograms_df.withColumn(
        "band", F.arrow_udf(_sigma_clip, "array<long>")("histogram")
    ).select(
        "station",
        "readings",
        inlier_count.alias("kept"),
        iterations.cast("int").alias("rounds"),
        min_level.cast("int").alias("low_mhz"),
        max_level.cast("int").alias("high_mhz"),
        (inlier_sum / inlier_count).alias("mean_mhz"),
    )
