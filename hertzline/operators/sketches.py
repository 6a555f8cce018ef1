"""Approximate aggregates using mergeable sketches, so no task has to hold an entire group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.functions.columns import all_not_null, with_columns_once
from hertzline.functions.numbers import is_finite
from hertzline.functions.times import seconds_between, utc_date
from hertzline.operators.history import ingest_lag_sec
from hertzline.operators.readings import DEFAULT_THRESHOLDS, is_plausible

PERCENTILES = (50, 95, 99)
# A percentile's relative rank error is at most 1 / ACCURACY.
ACCURACY = 2_000
# 2 ** REGISTER_BITS HyperLogLog registers give distinct counts a standard error of about 0.6%.
REGISTER_BITS = 15
WEEK_DAYS = 7


def _percentile_aggregates(value_col: str, unit: str) -> list[Column]:
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in PERCENTILES], ACCURACY
    )
    return [
        *(
            estimates[i].alias(f"p{percentile}_{unit}")
            for i, percentile in enumerate(PERCENTILES)
        ),
        F.max(value_col).alias(f"max_{unit}"),
    ]


def estimate_deviation_percentiles(history_df: DataFrame) -> DataFrame:
    """Estimate absolute deviation percentiles per grid and day, plus a per-grid rollup (null date)."""
    is_valid = is_plausible(F.col("frequency_hz")) & is_finite("deviation_hz")
    deviations_df = history_df.filter(
        all_not_null("grid", "event_ts") & is_valid
    ).select(
        "grid",
        utc_date("event_ts").alias("event_date"),
        F.abs("deviation_hz").alias("size"),
    )
    return deviations_df.groupingSets(
        [["grid", "event_date"], ["grid"]], "grid", "event_date"
    ).agg(F.count("*").alias("row_count"), *_percentile_aggregates("size", "hz"))


def estimate_lag_percentiles(history_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Estimate percentiles of ingest lag per source and alert lag per detector."""

    def select_lags(
        df: DataFrame, stage: str, origin_col: str, lag: Column
    ) -> DataFrame:
        return with_columns_once(df, {"lag": lag}).select(
            F.lit(stage).alias("stage"), F.col(origin_col).alias("origin"), "lag"
        )

    alert_lag = seconds_between("event_ts", "alert_generated_at")
    return (
        select_lags(history_df, "ingest", "source", ingest_lag_sec())
        .unionByName(select_lags(alerts_df, "alert", "detector", alert_lag))
        .filter(F.col("lag").isNotNull())
        .groupBy("stage", "origin")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("lag") > DEFAULT_THRESHOLDS.stale_sec).alias(
                f"over_{DEFAULT_THRESHOLDS.stale_sec}"
            ),
            *_percentile_aggregates("lag", "sec"),
        )
    )


def daily_sketches(history_df: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of stations and readings per grid and day.

    Station names are hashed first because the sketch ignores empty strings.
    """
    return (
        history_df.filter(all_not_null("grid", "station", "event_ts"))
        .groupBy("grid", utc_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("station"), REGISTER_BITS).alias("stations"),
            F.hll_sketch_agg(F.xxhash64("station", "event_ts"), REGISTER_BITS).alias(
                "readings"
            ),
        )
    )


def estimate_weekly_distinct(sketches_df: DataFrame) -> DataFrame:
    """Estimate trailing 7-day distinct station and reading counts from ``daily_sketches`` output."""
    day_readings = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("readings"))
    return (
        sketches_df.withColumn("days_later", F.explode(F.lit(list(range(WEEK_DAYS)))))
        .groupBy("grid", F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.sum("row_count").alias("week_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("week_stations"),
            F.hll_sketch_estimate(F.hll_union_agg("readings")).alias("week_readings"),
            F.max(day_readings).alias("day_readings"),
        )
        .filter(F.col("day_readings").isNotNull())
    )
