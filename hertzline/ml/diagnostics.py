"""Exact feature and score statistics for monitoring a model and deciding when to retrain it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline import names
from hertzline.functions.times import utc_date
from hertzline.ml.features import NUMERIC_FEATURES
from hertzline.operators.detectors import DECISION_THRESHOLD
from hertzline.operators.measures import total
from hertzline.operators.sequences import with_preceding
from hertzline.schemas import STRING, build_schema, create_local_df
from hertzline.settings import ScoringSettings


def _two_sample_cumulative_counts(df: DataFrame, in_first_sample: Column) -> DataFrame:
    """Count each sample's rows at and below every distinct value of each feature."""
    unpivoted_features = F.stack(
        F.lit(len(NUMERIC_FEATURES)),
        *(
            expr
            for name in NUMERIC_FEATURES
            for expr in (F.lit(name), F.col(name).cast("double"))
        ),
    )
    counts = (
        df.select(
            in_first_sample.alias("in_first"),
            unpivoted_features.alias("feature", "value"),
        )
        .groupBy("feature", "value")
        .agg(
            F.count_if("in_first").alias("first"),
            F.count_if(~F.col("in_first")).alias("second"),
        )
    )
    cumulative_measures = {
        "first_below": total("first"),
        "second_below": total("second"),
    }
    return with_preceding(counts, ["feature"], ["value"], cumulative_measures)


def _fill_missing_features(results: DataFrame, *count_columns: str) -> DataFrame:
    features = create_local_df(
        results.sparkSession, zip(NUMERIC_FEATURES), build_schema(feature=STRING)
    )
    return features.join(results, "feature", "left").fillna(0, subset=count_columns)


def feature_auc(df: DataFrame) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature. Ties count as 0.5."""
    concordant_pairs = F.col("first") * (F.col("second_below") + F.col("second") / 2)
    total_pairs = F.sum("first").cast("double") * F.sum("second")
    aucs = (
        _two_sample_cumulative_counts(df, F.col("label") == 1)
        .groupBy("feature")
        .agg(
            F.sum("first").alias("positives"),
            F.sum("second").alias("negatives"),
            F.try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
        )
    )
    return _fill_missing_features(aucs, "positives", "negatives")


def feature_drift(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance between historical and recent readings."""
    combined = history.select(
        *NUMERIC_FEATURES, F.lit(True).alias("is_history")
    ).unionByName(recent.select(*NUMERIC_FEATURES, F.lit(False).alias("is_history")))
    counts = _two_sample_cumulative_counts(combined, F.col("is_history"))
    sample_sizes = counts.groupBy("feature").agg(
        F.sum("first").alias("history_rows"), F.sum("second").alias("fresh_rows")
    )
    history_cumulative = F.col("first_below") + F.col("first")
    recent_cdf = F.try_divide(F.col("second_below") + F.col("second"), "fresh_rows")
    cdf_diff = F.try_divide(history_cumulative, "history_rows") - recent_cdf
    is_out_of_range = (history_cumulative == 0) | (
        F.col("first_below") == F.col("history_rows")
    )
    out_of_range_count = F.when(
        is_out_of_range & (F.col("history_rows") > 0), F.col("second")
    )
    # The sample sizes are safe to broadcast: there is only one row per feature.
    drift = (
        counts.join(F.broadcast(sample_sizes), "feature")
        .groupBy("feature", "history_rows", "fresh_rows")
        .agg(
            F.max(F.abs(cdf_diff)).alias("distance"),
            F.sum(out_of_range_count).alias("outside_range"),
        )
    )
    return _fill_missing_features(drift, "history_rows", "fresh_rows", "outside_range")


def threshold_curve(scored: DataFrame, step_pct: int = 5) -> DataFrame:
    """Count true and false positives against ``label`` at each probability threshold in one pass."""
    is_positive = F.col("label") == 1

    def count_at_threshold(threshold_pct: int) -> Column:
        is_flagged = F.col("p_anom") >= threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.count_if(is_flagged & is_positive).alias("hits"),
            F.count_if(is_flagged & ~is_positive).alias("false_alarms"),
        )

    points = F.array(*map(count_at_threshold, range(0, 101, step_pct)))
    return scored.agg(points.alias("points")).select(F.inline("points"))


def daily_scores(
    scored: DataFrame, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Summarize model predictions and weak labels per station and day."""
    probability = F.col("p_anom")
    return scored.groupBy("station", "event_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("label") == 1).alias("weak_anomalies"),
        F.count_if(probability > DECISION_THRESHOLD).alias("flagged"),
        F.count_if(probability >= settings.prob_crit).alias("critical"),
        F.least(F.avg(probability), F.max(probability)).alias("mean_p"),
        F.max(probability).alias("max_p"),
    )


def audit_alerts(labelled_readings: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the daily confusion matrix, precision and recall of stored model alerts against labels."""
    alerts = documents.filter(F.col("detector") == names.MODEL_DETECTOR)
    combined = labelled_readings.select(
        "station", "event_ts", "label", F.lit(False).alias("flagged")
    ).union(alerts.select("station", "event_ts", F.lit(None), F.lit(True)))
    is_anomalous = F.col("label") == 1
    is_flagged = F.col("flagged")
    true_positives = F.col("hits")
    return (
        combined.groupBy("station", "event_ts")
        .agg(F.max("label").alias("label"), F.bool_or("flagged").alias("flagged"))
        .filter(F.col("label").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.count_if(is_anomalous & is_flagged).alias("hits"),
            F.count_if(is_anomalous & ~is_flagged).alias("misses"),
            F.count_if(~is_anomalous & is_flagged).alias("false_alarms"),
            F.count_if(~is_anomalous & ~is_flagged).alias("quiet"),
        )
        .withColumn(
            "alert_precision",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "alert_recall",
            F.try_divide(true_positives, true_positives + F.col("misses")),
        )
    )
