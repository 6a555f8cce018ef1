"""Predict from a normal reading whether its station is about to reach the warning threshold."""

from datetime import datetime, timedelta

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hertzline.functions.times import seconds_between
from hertzline.ml.forest import fit_forest, training_examples, with_probability
from hertzline.operators.measures import min_measure
from hertzline.operators.readings import DEFAULT_THRESHOLDS, deviation
from hertzline.operators.sequences import with_bounded_window_columns, with_preceding
from hertzline.settings import TrainingSettings

HORIZON_SEC = 60
LOOKBACK_SEC = 120
LAGS = (1, 2, 3, 6)

CASE = ("station", "event_ts", "label")
FEATURES = ("size", "projected_size", *(f"rise_{lag}" for lag in LAGS), "recent_range")


def cases(readings: DataFrame) -> DataFrame:
    """Build labelled examples from normal readings whose station reports again within the horizon.

    The label is 1 if the warning threshold is reached within the horizon. Features use no future
    data: the deviation's magnitude, its growth per lag, its linear extrapolation and its recent range.
    """
    signed_deviation = F.col("signed")
    event_ts = F.col("event_ts")
    is_warning = F.abs(signed_deviation) >= DEFAULT_THRESHOLDS.dev_warn

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for lag in LAGS:
            age_sec = seconds_between(F.lag("event_ts", lag).over(window), "event_ts")
            columns[f"signed_{lag}"] = F.when(
                age_sec <= LOOKBACK_SEC, F.lag(signed_deviation, lag).over(window)
            )
        return columns

    def is_within_horizon(ts_column: str) -> Column:
        return F.coalesce(
            seconds_between(event_ts, ts_column) <= HORIZON_SEC, F.lit(False)
        )

    def compute_rise(lag: int) -> Column:
        return F.coalesce(
            F.signum(signed_deviation) * (signed_deviation - F.col(f"signed_{lag}")),
            F.lit(0.0),
        )

    series = readings.withColumn("signed", deviation(F.col("frequency_hz")))
    lookahead = {
        "next_ts": min_measure("event_ts"),
        "next_high_ts": min_measure(F.when(is_warning, event_ts)),
    }
    series = with_preceding(
        series, ["station"], ["event_ts"], lookahead, descending=True
    )
    recent_deviations = [signed_deviation, *(f"signed_{lag}" for lag in LAGS)]
    return (
        with_bounded_window_columns(
            series, ["station"], "event_ts", build_lag_columns, back=max(LAGS)
        )
        .filter(~is_warning & is_within_horizon("next_ts"))
        .select(
            "station",
            "event_ts",
            is_within_horizon("next_high_ts").cast("int").alias("label"),
            F.abs(signed_deviation).alias("size"),
            F.abs(F.abs(signed_deviation) + compute_rise(1)).alias("projected_size"),
            *(compute_rise(lag).alias(f"rise_{lag}") for lag in LAGS),
            (F.greatest(*recent_deviations) - F.least(*recent_deviations)).alias(
                "recent_range"
            ),
        )
    )


def split_at_cutoff(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split examples into those whose label is known before the cutoff and those at or after it."""
    event_ts = F.col("event_ts")
    is_label_known = event_ts < cutoff - timedelta(seconds=HORIZON_SEC)
    return examples.filter(is_label_known), examples.filter(event_ts >= cutoff)


def fit(
    train_df: DataFrame,
    settings: TrainingSettings = TrainingSettings(trees=30, max_depth=6),
) -> RandomForestClassificationModel:
    """Fit the early warning model on labelled examples."""
    num_rows = train_df.count()
    with training_examples(
        train_df, num_rows, FEATURES, settings.max_training_rows
    ) as examples:
        return fit_forest(examples, settings.trees, settings.max_depth, settings.seed)


def predict(forest: RandomForestClassificationModel, examples: DataFrame) -> DataFrame:
    """Score each example with ``p_warn``, the probability of a warning within the horizon."""
    scored = with_probability(examples, forest, FEATURES, "p_warn")
    return scored.select(*CASE, "p_warn")
