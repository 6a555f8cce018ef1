"""Features, weak labels and train/test splits shared by training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.functions.times import utc_hour
from hertzline.operators.history import is_complete
from hertzline.operators.telemetry import MEASUREMENT_COLUMNS
from hertzline.settings import TrainingSettings

NUMERIC_FEATURES = (*MEASUREMENT_COLUMNS, "dev_abs_hz", "dt_abs", "hour")
FEATURES = (*NUMERIC_FEATURES, "station_idx")

_SAMPLE_HASH_BITS = 53


def with_features(readings: DataFrame) -> DataFrame:
    """Add the features derived from a reading's timestamp and measurements."""
    return readings.withColumns(
        {
            "dev_abs_hz": F.abs("deviation_hz"),
            "dt_abs": F.abs("dt"),
            "hour": utc_hour("event_ts"),
        }
    )


def weak_label(settings: TrainingSettings = TrainingSettings()) -> Column:
    """Return 1 if the absolute deviation or time difference reaches its threshold, otherwise 0."""
    has_high_deviation = F.abs("deviation_hz") >= settings.warn_hz
    return (has_high_deviation | (F.abs("dt") >= settings.dt_abs_stale)).cast("int")


def labelled_rows(
    history: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the complete history rows with their numeric features and ``label``."""
    complete_rows = history.filter(is_complete()).select(
        "event_ts", "station", *MEASUREMENT_COLUMNS
    )
    return with_features(complete_rows).withColumn("label", weak_label(settings))


def label_distribution(df: DataFrame) -> DataFrame:
    """Return the count and fraction of rows per label, and whether both labels are present."""
    counts = df.agg(
        F.array(*(F.count_if(F.col("label") == label) for label in (0, 1))).alias(
            "counts"
        )
    )
    total_rows = F.col("counts")[0] + F.col("counts")[1]
    return (
        counts.select("counts", F.posexplode("counts").alias("label", "row_count"))
        .filter(F.col("row_count") > 0)
        .select(
            "label",
            "row_count",
            (F.col("row_count") / total_rows).alias("share"),
            (F.col("row_count") < total_rows).alias("can_train"),
        )
    )


def draw(seed: int) -> Column:
    """Hash the seed, station and timestamp to a deterministic uniform value in [0, 1).

    Unlike a random column, the value is identical for duplicate readings and stable across
    repartitioning and task retries.
    """
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "station", "event_ts"), 64 - _SAMPLE_HASH_BITS
    )
    return hash_bits / 2**_SAMPLE_HASH_BITS


def is_test(settings: TrainingSettings = TrainingSettings()) -> Column:
    """Return whether a row belongs to the test set."""
    return draw(settings.seed) < settings.test_fraction


def split(
    df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets."""
    return df.filter(~is_test(settings)), df.filter(is_test(settings))
