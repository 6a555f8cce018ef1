"""Walk-forward validation and cross-validated hyperparameter tuning for the classifier."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, time, timedelta
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hertzline.functions.times import utc_date
from hertzline.ml.classifier import AnomalyModel, require_both_labels
from hertzline.ml.features import FEATURES, draw, with_features
from hertzline.ml.forest import area_under_roc, count_alike, with_probability
from hertzline.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    build_schema,
    create_local_df,
)
from hertzline.session import cached, run_concurrently, spread
from hertzline.settings import TrainingSettings

CONCURRENT_FITS = 3

_DAY_RESULT_SCHEMA = build_schema(
    test_date=DATE,
    train_rows=LONG,
    test_rows=LONG,
    test_anomalies=LONG,
    unseen_stations=LONG,
    auc=DOUBLE,
)
_TUNING_RESULT_SCHEMA = build_schema(
    trees=INT,
    max_depth=INT,
    row_count=LONG,
    mean_auc=DOUBLE,
    min_auc=DOUBLE,
    is_best=BOOLEAN,
)


def _held_out_aucs(
    models: Sequence[AnomalyModel], test_df: DataFrame
) -> list[float | None]:
    """Compute test AUCs for models fitted together. Rows that no model distinguishes are scored once."""
    forests = [model.forest for model in models]
    examples = models[0].stations.encode(with_features(spread(test_df)))
    with cached(count_alike(examples, forests, FEATURES)) as weighted_examples:
        predictions = (
            with_probability(weighted_examples, forest, FEATURES, "p_anom")
            for forest in forests
        )
        return [area_under_roc(scored, "p_anom", "count") for scored in predictions]


def _collect_daily_stats(df: DataFrame) -> list[Row]:
    """Collect daily counts of rows, anomalies and first-seen stations, sorted by date."""
    is_first_seen = F.col("day") == F.min("day").over(Window.partitionBy("station"))
    daily_stats = (
        df.groupBy("station", utc_date("event_ts").alias("day"))
        .agg(F.count("*").alias("rows"), F.sum("label").alias("anomalies"))
        .withColumn("is_debut", is_first_seen)
        .groupBy("day")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("anomalies").alias("anomalies"),
            F.count_if("is_debut").alias("debuts"),
        )
    )
    return sorted(daily_stats.collect())


def forward_validation(
    df: DataFrame, settings: TrainingSettings = TrainingSettings(), days: int = 3
) -> DataFrame:
    """For each of the last ``days`` days, evaluate a classifier trained on all earlier days."""
    spark = df.sparkSession
    event_ts = F.col("event_ts")
    daily_stats = _collect_daily_stats(df)

    def evaluate_day(test_stats: Row) -> tuple:
        train_stats = [stats for stats in daily_stats if stats.day < test_stats.day]
        train_rows = sum(stats.rows for stats in train_stats)
        train_anomalies = sum(stats.anomalies for stats in train_stats)
        auc = None
        if (
            0 < train_anomalies < train_rows
            and 0 < test_stats.anomalies < test_stats.rows
        ):
            # Timestamp bounds allow predicate pushdown; filtering on a derived date would not.
            day_start = datetime.combine(test_stats.day, time.min, UTC)
            is_test_day = (event_ts >= day_start) & (
                event_ts < day_start + timedelta(days=1)
            )
            model = AnomalyModel.fit(df.filter(event_ts < day_start), settings)
            [auc] = _held_out_aucs([model], df.filter(is_test_day))
        return (
            test_stats.day,
            train_rows,
            test_stats.rows,
            test_stats.anomalies,
            test_stats.debuts,
            auc,
        )

    tasks = [partial(evaluate_day, stats) for stats in daily_stats[-days:]]
    return create_local_df(
        spark, run_concurrently(spark, tasks, CONCURRENT_FITS), _DAY_RESULT_SCHEMA
    )


def tune(
    df: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    trees: Sequence[int] = (20, 100),
    depths: Sequence[int] = (5, 10),
    folds: int = 3,
) -> tuple[AnomalyModel, DataFrame]:
    """Grid-search tree count and depth with k-fold cross-validation.

    Returns the best model, refitted on all rows, and the scores. Ties go to the fewest trees, then
    the lowest depth. A fold that is missing a class gets an AUC of 0.5.
    """
    spark = df.sparkSession
    label_counts = require_both_labels(df)
    fold = F.floor(draw(settings.seed) * folds)
    param_grid = [
        replace(settings, trees=num_trees, max_depth=depth)
        for num_trees, depth in product(sorted(trees), sorted(depths))
    ]

    def evaluate_fold(fold_index: int) -> list[float]:
        train_df = df.filter(fold != fold_index)
        test_df = df.filter(fold == fold_index)
        fold_aucs = _held_out_aucs(AnomalyModel.fit_each(train_df, param_grid), test_df)
        return [0.5 if auc is None else auc for auc in fold_aucs]

    tasks = [partial(evaluate_fold, fold_index) for fold_index in range(folds)]
    aucs_by_params = dict(
        zip(param_grid, zip(*run_concurrently(spark, tasks, CONCURRENT_FITS)))
    )
    best_params = max(param_grid, key=lambda params: fmean(aucs_by_params[params]))
    num_rows = sum(label_counts.values())
    scores = [
        (
            params.trees,
            params.max_depth,
            num_rows,
            fmean(aucs),
            min(aucs),
            params == best_params,
        )
        for params, aucs in aucs_by_params.items()
    ]
    model = replace(AnomalyModel.fit(df, best_params), label_counts=label_counts)
    return model, create_local_df(spark, scores, _TUNING_RESULT_SCHEMA)
