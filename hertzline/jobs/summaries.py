"""Jobs that pre-aggregate the archive so downstream queries do not have to rescan it."""

from functools import reduce

from pyspark.sql import DataFrame

from hertzline.operators import sketches, stations
from hertzline.operators.readings import get_station_readings
from hertzline.sources.tables import SnapshotTable


def write_rollups(history_df: DataFrame, folder: str) -> DataFrame:
    """Write one rollup table per grain, each from the next finer one, and return their union."""
    periods = stations.to_periods(get_station_readings(history_df))
    tables = []
    for grain in stations.GRAINS:
        periods = SnapshotTable(f"{folder}/{grain}").replace(
            stations.roll_up(periods, grain)
        )
        tables.append(periods)
    return reduce(DataFrame.unionByName, tables)


def write_regular_series(history_df: DataFrame, path: str) -> DataFrame:
    """Resample each station's readings to a fixed interval, then write and return the table."""
    return SnapshotTable(path).replace(
        stations.regular_series(get_station_readings(history_df))
    )


def write_daily_sketches(history_df: DataFrame, path: str) -> DataFrame:
    """Write the sketches for each grid and day, and return the saved table."""
    return SnapshotTable(path).replace(sketches.daily_sketches(history_df))
