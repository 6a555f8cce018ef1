"""Queries for feature preparation, model training, scoring and evaluation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline import names
from hertzline.jobs import training
from hertzline.jobs.history import import_history
from hertzline.ml import diagnostics, features, outliers, validation
from hertzline.ml.station_index import StationIndex
from hertzline.operators.alerts import document_id
from hertzline.operators.telemetry import (
    MEASUREMENT_COLUMNS,
    decode_telemetry,
    decode_scorable_records,
)
from hertzline.session import spread
from hertzline.sources.alert_store import open_alert_store
from hertzline.sources.dataset import load, open_telemetry_source
from hertzline.sources.site import Site
from hertzline.streaming.detectors import DetectorOutputs, start_scorer
from hertzline.streaming.operations import run_model_cycle
from hertzline.streaming.runner import StreamSettings, await_all

RETRAINING_TIME = datetime(2024, 3, 7, tzinfo=UTC)
EARLY_WARNING_CUTOFF = datetime(2024, 3, 2, tzinfo=UTC)


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "telemetry_history")


def _load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.labelled_rows(_load_history(spark, data_dir))


def _load_scorable_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_scorable_records(
        spread(load(spark, data_dir, "telemetry_topic")), "station"
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's numeric features and weak label for every complete history row."""
    return _load_labelled_rows(spark, data_dir)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per weak label and report whether both classes are present for training."""
    return features.label_distribution(_load_labelled_rows(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's train/test assignment, which all its duplicates share."""
    site = Site.scratch(spark, "split")
    history_df = _load_history(spark, data_dir)
    train_df, test_df = training.write_train_test_split(
        history_df, site.table("train"), site.table("test")
    )
    return (
        train_df.withColumn("is_test", F.lit(False))
        .union(test_df.withColumn("is_test", F.lit(True)))
        .groupBy("station", "event_ts")
        .agg(F.count("*").alias("row_count"), F.bool_or("is_test").alias("is_test"))
    )


def station_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical index of every station in the history or the telemetry."""
    index = StationIndex.fit(_load_labelled_rows(spark, data_dir))
    index.save(Site.scratch(spark, "stations").table("station_index"))
    return index.usage(
        decode_telemetry(load(spark, data_dir, "telemetry_topic"), "station")
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC as a baseline for the models."""
    return diagnostics.feature_auc(_load_labelled_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the history and recent telemetry."""
    recent_df = features.with_features(_load_scorable_telemetry(spark, data_dir))
    return diagnostics.feature_drift(_load_labelled_rows(spark, data_dir), recent_df)


def train_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and score every complete history row with the saved model."""
    path = Site.scratch(spark, "training").model
    model = training.train_classifier(_load_history(spark, data_dir), path).model
    scored_df = model.score(spread(_load_labelled_rows(spark, data_dir)))
    return scored_df.withColumn("is_test", features.is_test()).select(
        "event_ts",
        "station",
        *MEASUREMENT_COLUMNS,
        "label",
        "is_test",
        "p_anom",
        "prediction"
    )


def ml_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the history, score the telemetry stream and return all predictions."""
    site = Site.scratch(spark, "scoring")
    training.fit_classifier(_load_history(spark, data_dir)).save(site.model)
    outputs = DetectorOutputs.for_model(site)
    settings = StreamSettings.backfill(site.checkpoint("scorer"))
    await_all(
        start_scorer(
            spark, open_telemetry_source(data_dir), site.model, outputs, settings
        )
    )
    return outputs.table.read(spark).drop("model_version", "history_rows")


def retrain_and_restart_stream(
    spark: SparkSession, data_dir: str, retrain_at: datetime = RETRAINING_TIME
) -> DataFrame:
    """Replay telemetry through two model cycles and return scores with their model versions."""
    site = Site.scratch(spark, "model-cycle")
    import_history(_load_history(spark, data_dir), site.history)
    topic = site.topic(names.TELEMETRY_TOPIC)
    records_df = load(spark, data_dir, "telemetry_topic")
    before_retrain = F.col("appended_at") < retrain_at
    for commit_id, batch_filter in (
        ("before-retraining", before_retrain),
        ("after-retraining", ~before_retrain),
    ):
        topic.publish(records_df.filter(batch_filter), commit_id)
        run_model_cycle(spark, topic, site)

    outputs = DetectorOutputs.for_model(site)
    scored_df = outputs.table.read(spark).withColumn("topic", F.lit(outputs.topic.name))
    stored_ids_df = open_alert_store(site.alert_store).read(spark).select("doc_id")
    return scored_df.join(
        stored_ids_df, document_id() == F.col("doc_id"), "left"
    ).select(
        "partition_no",
        "offset_no",
        "model_version",
        "history_rows",
        "p_anom",
        F.col("doc_id").isNotNull().alias("indexed"),
    )


def ml_rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full archive with a saved model and summarize per station and day."""
    site = Site.scratch(spark, "rescoring")
    training.fit_classifier(_load_history(spark, data_dir)).save(site.model)
    scored_df = training.rescore_history(
        _load_history(spark, data_dir), site.model, site.table("scores")
    )
    return diagnostics.daily_scores(scored_df)


def ml_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored model alerts against the archive's weak labels, per day."""
    return diagnostics.audit_alerts(
        _load_labelled_rows(spark, data_dir), load(spark, data_dir, "alert_index")
    )


def model_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives on recent telemetry at each probability threshold."""
    scored_df = training.fit_classifier(_load_history(spark, data_dir)).score(
        _load_scorable_telemetry(spark, data_dir)
    )
    return diagnostics.threshold_curve(
        scored_df.withColumn("label", features.weak_label())
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's features by importance."""
    return training.fit_classifier(_load_history(spark, data_dir)).feature_importance()


def model_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation on each of the last three days, training on earlier days."""
    return validation.forward_validation(_load_labelled_rows(spark, data_dir))


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation scores per tree count and depth, and save the best model."""
    return training.tune_classifier(
        _load_history(spark, data_dir), Site.scratch(spark, "tuning").model
    )


def early_warning_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = EARLY_WARNING_CUTOFF
) -> DataFrame:
    """Predict the probability of a warning within a minute of each normal reading from the cutoff on."""
    path = Site.scratch(spark, "early-warning").table("model")
    return training.train_early_warning(_load_history(spark, data_dir), path, cutoff)


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multivariate anomaly scores from frequency, phase and time difference."""
    return outliers.anomaly_scores(_load_history(spark, data_dir))
