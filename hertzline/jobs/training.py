"""Jobs that fit, save and apply models."""

import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hertzline.functions.times import utc_date
from hertzline.ml import early_warning, validation
from hertzline.ml.classifier import AnomalyModel
from hertzline.ml.features import labelled_rows, split
from hertzline.ml.forest import area_under_roc
from hertzline.operators.readings import get_station_readings
from hertzline.operators.telemetry import MEASUREMENT_COLUMNS
from hertzline.schemas import DATE, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from hertzline.session import cached, materialize, run_concurrently, spread
from hertzline.settings import TrainingSettings
from hertzline.sources.folders import Folder
from hertzline.sources.tables import DailyTable, SnapshotTable

log = logging.getLogger(__name__)

SHOWN_PREDICTIONS = 20

SCORED_ROW_SCHEMA = build_schema(
    event_ts=TIMESTAMP,
    event_date=DATE,
    station=STRING,
    **dict.fromkeys(MEASUREMENT_COLUMNS, DOUBLE),
    label=INT,
    p_anom=DOUBLE,
    model_version=INT,
)


@dataclass(frozen=True)
class TrainingReport:
    """A saved model and its evaluation results on the test set."""

    model: AnomalyModel
    auc: float | None
    predictions: list[Row]


def write_train_test_split(
    history_df: DataFrame,
    train_path: str,
    test_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Write the labelled training and test sets as two tables and return them."""
    train_df, test_df = split(labelled_rows(history_df, settings), settings)
    return SnapshotTable(train_path).replace(train_df), SnapshotTable(
        test_path
    ).replace(test_df)


def _cached_labelled_rows(
    history_df: DataFrame, settings: TrainingSettings
) -> AbstractContextManager[DataFrame]:
    """Cache the projected, labelled rows so all training passes share one scan of the history."""
    return cached(spread(labelled_rows(history_df, settings)))


def fit_classifier(
    history_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> AnomalyModel:
    """Fit the same model as ``train_classifier`` without evaluating or saving it."""
    with _cached_labelled_rows(history_df, settings) as labelled_df:
        return AnomalyModel.train(labelled_df, settings)


def train_classifier(
    history_df: DataFrame,
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingReport:
    """Label the history, then fit, evaluate and save the classifier, replacing the previous one.

    Raises ``TooFewLabelsError`` and saves nothing unless both classes are present.
    """
    with _cached_labelled_rows(history_df, settings) as labelled_df:
        model = AnomalyModel.train(labelled_df, settings)
        scored_df = model.score(split(labelled_df, settings)[1])
        auc, predictions = run_concurrently(
            history_df.sparkSession,
            [
                lambda: area_under_roc(scored_df, "p_anom"),
                lambda: scored_df.select("label", "prediction", "p_anom").take(
                    SHOWN_PREDICTIONS
                ),
            ],
        )
    log.info("rows per label: %s", model.label_counts)
    log.info("held-out area under the ROC curve: %s", auc)
    for prediction in predictions:
        log.info("held-out label %d, prediction %d, p_anom %.4f", *prediction)
    return TrainingReport(model.save(model_path), auc, predictions)


def tune_classifier(
    history_df: DataFrame,
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Tune forest size and depth by cross-validation, save the best model and return all scores."""
    with _cached_labelled_rows(history_df, settings) as labelled_df:
        model, scores_df = validation.tune(labelled_df, settings)
    model.save(model_path)
    return scores_df


def rescore_history(
    history_df: DataFrame,
    model_path: str,
    scores_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Score all complete rows with the saved model; write and return a date-partitioned table."""
    spark = history_df.sparkSession
    model = AnomalyModel.load(spark, model_path)
    scored_df = model.score(spread(labelled_rows(history_df, settings))).withColumns(
        {"event_date": utc_date("event_ts"), "model_version": F.lit(model.version)}
    )
    scores_table = DailyTable(scores_path, SCORED_ROW_SCHEMA)
    scores_table.replace(scored_df)
    return scores_table.read(spark)


def train_early_warning(
    history_df: DataFrame, model_path: str, cutoff: datetime
) -> DataFrame:
    """Fit and save the early-warning model on data before the cutoff, and score the data after it.

    If the training set is empty, no model is saved and ``p_warn`` is 0.5 for every row.
    """
    cases_df = materialize(
        early_warning.cases(get_station_readings(history_df)), "cases"
    )
    train_df, test_df = early_warning.split_at_cutoff(cases_df, cutoff)
    if train_df.isEmpty():
        log.warning("there are no cases before %s, so no model is saved", cutoff)
        return test_df.select(*early_warning.CASE, F.lit(0.5).alias("p_warn"))
    model = early_warning.fit(train_df)
    Folder(history_df.sparkSession, model_path).replace(model.save)
    scored_df = early_warning.predict(model, test_df)
    log.info(
        "area under the ROC curve from %s: %s",
        cutoff,
        area_under_roc(scored_df, "p_warn"),
    )
    return scored_df
