"""Reporting queries on archived frequency readings."""

from pyspark.sql import DataFrame, SparkSession

from hertzline.jobs import summaries
from hertzline.operators import balancing, grids, sketches, stations
from hertzline.operators.readings import get_grid_readings, get_station_readings
from hertzline.sources.dataset import load
from hertzline.sources.site import Site


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "telemetry_history")


def _load_grid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.compute_grid_levels(get_grid_readings(_load_history(spark, data_dir)))


def frequency_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's readings by minute, hour and day."""
    path = Site.scratch(spark, "rollups").table("rollups")
    return summaries.write_rollups(_load_history(spark, data_dir), path)


def band_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal, warning, critical and out-of-band durations per station and day."""
    return stations.compute_band_compliance(
        get_station_readings(_load_history(spark, data_dir))
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where a station's timestamps advanced but its frequency stayed constant."""
    return stations.find_stuck_runs(
        get_station_readings(_load_history(spark, data_dir))
    )


def excursion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of critical deviation at each station."""
    return stations.find_excursions(
        get_station_readings(_load_history(spark, data_dir))
    )


def steepest_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 frequency ramps per day by absolute rate of change."""
    return stations.find_steepest_ramps(
        get_station_readings(_load_history(spark, data_dir))
    )


def station_normal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's normal frequency range for threshold tuning."""
    return stations.compute_normal_bands(
        get_station_readings(_load_history(spark, data_dir))
    )


def warning_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warnings per station at several release thresholds to help reduce flapping."""
    return stations.count_hysteresis_warnings(
        get_station_readings(_load_history(spark, data_dir))
    )


def deviation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of signed deviation for each grid."""
    return grids.compute_deviation_histogram(
        get_grid_readings(_load_history(spark, data_dir))
    )


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's time-of-day frequency profile in 15-minute buckets."""
    return grids.compute_time_of_day_profile(
        get_grid_readings(_load_history(spark, data_dir))
    )


def grid_wide_disturbances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which most of a grid's reporting stations had a critical deviation."""
    return grids.find_grid_wide_disturbances(
        get_grid_readings(_load_history(spark, data_dir))
    )


def station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's bias relative to its grid's median to detect miscalibration."""
    return grids.compute_station_bias(get_grid_readings(_load_history(spark, data_dir)))


def grid_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative synchronous clock drift for each grid."""
    return balancing.compute_clock_drift(_load_grid_levels(spark, data_dir))


def reserve_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive primary reserve activation from frequency per grid and 15-minute interval."""
    return balancing.compute_reserve_activation(_load_grid_levels(spark, data_dir))


def hour_change_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's frequency steps at hour boundaries (caused by trading, not faults)."""
    return balancing.compute_hour_change_steps(_load_grid_levels(spark, data_dir))


def deviation_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall percentiles of absolute deviation per grid."""
    return sketches.estimate_deviation_percentiles(_load_history(spark, data_dir))


def delivery_lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of measurement-to-ingest and measurement-to-alert latency."""
    return sketches.estimate_lag_percentiles(
        _load_history(spark, data_dir), load(spark, data_dir, "alert_index")
    )


def distinct_readings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and reading counts per grid over a trailing 7-day window."""
    path = Site.scratch(spark, "sketches").table("daily_sketches")
    return sketches.estimate_weekly_distinct(
        summaries.write_daily_sketches(_load_history(spark, data_dir), path)
    )
