"""Cleaned, deduplicated time series used as input to all frequency reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.functions.columns import all_not_null
from hertzline.settings import RuleSettings

DEFAULT_THRESHOLDS = RuleSettings()

# Station polling interval. Readings more than MAX_GAP_SEC apart are not continuous.
POLL_SEC = 10
MAX_GAP_SEC = 60


def is_plausible(frequency: Column) -> Column:
    """Return whether a frequency is physically possible in an operating grid."""
    return frequency.between(DEFAULT_THRESHOLDS.hard_min, DEFAULT_THRESHOLDS.hard_max)


def is_out_of_band(frequency: Column) -> Column:
    """Return whether a frequency is outside the allowed band."""
    return (frequency < DEFAULT_THRESHOLDS.freq_low) | (
        frequency > DEFAULT_THRESHOLDS.freq_high
    )


def deviation(frequency: Column) -> Column:
    """Return the signed deviation from the nominal frequency."""
    return frequency - DEFAULT_THRESHOLDS.nominal_hz


def level_mhz(frequency: Column) -> Column:
    """Return the deviation in integer millihertz, so that sums and comparisons are exact."""
    return (
        F.floor(frequency * 1000 + 0.5) - int(DEFAULT_THRESHOLDS.nominal_hz * 1000)
    ).cast("int")


def classify_frequency(frequency: Column) -> Column:
    """Return the most severe matching class: implausible, out_of_band, critical, warning, normal."""
    abs_deviation = F.abs(deviation(frequency))
    return (
        F.when(~is_plausible(frequency), "implausible")
        .when(is_out_of_band(frequency), "out_of_band")
        .when(abs_deviation >= DEFAULT_THRESHOLDS.dev_crit, "critical")
        .when(abs_deviation >= DEFAULT_THRESHOLDS.dev_warn, "warning")
        .otherwise("normal")
    )


def _deduplicate_plausible_readings(history_df: DataFrame, *keys: str) -> DataFrame:
    return (
        history_df.filter(all_not_null(*keys) & is_plausible(F.col("frequency_hz")))
        .groupBy(*keys)
        .agg(F.max("frequency_hz").alias("frequency_hz"))
    )


def get_station_readings(history_df: DataFrame) -> DataFrame:
    """Deduplicate plausible readings by station and timestamp, keeping the highest frequency."""
    return _deduplicate_plausible_readings(history_df, "station", "event_ts")


def get_grid_readings(history_df: DataFrame) -> DataFrame:
    """Like ``get_station_readings``, but also keyed by grid. Rows with a null grid are dropped."""
    return _deduplicate_plausible_readings(history_df, "grid", "station", "event_ts")
