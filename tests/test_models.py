"""Tests for model training and scoring on small histories with known ground truth."""

import json
import random
from dataclasses import replace

import pytest

from hertzline import names
from hertzline.jobs.history import import_history
from hertzline.jobs.training import (
    fit_classifier,
    rescore_history,
    train_classifier,
    tune_classifier,
)
from hertzline.ml import early_warning, features, validation
from hertzline.ml.classifier import AnomalyModel, TooFewLabelsError
from hertzline.ml.station_index import MAX_BROADCAST_BYTES, StationIndex
from hertzline.operators.readings import get_station_readings
from hertzline.settings import TrainingSettings
from hertzline.sources.dataset import load
from hertzline.sources.site import Site
from hertzline.streaming.detectors import DetectorOutputs, start_scorer
from hertzline.streaming.operations import retrain
from hertzline.streaming.runner import StreamSettings, await_all
from tests import brute_force
from tests.support import (
    at,
    with_read_counter,
    history,
    history_row,
    log,
    rows,
    telemetry,
    values,
)

SMALL_MODEL_SETTINGS = TrainingSettings(trees=5)


def make_history_with_anomalies(spark, count=600):
    """Create a history DataFrame for 200 stations in which every third reading is anomalous."""
    frequencies = [50.0, 50.001, 50.06]
    records = [history_row(n, frequencies[n % 3], f"S{n % 200}") for n in range(count)]
    return history(spark, records)


def test_train_test_split_depends_only_on_seed_station_and_time(spark):
    def get_holdout_timestamps(history_df, seed):
        _, test_df = features.split(
            features.labelled_rows(history_df), TrainingSettings(seed=seed)
        )
        return set(values(test_df, "event_ts"))

    small_df = make_history_with_anomalies(spark, 300)
    large_df = make_history_with_anomalies(spark).repartition(5)
    assert get_holdout_timestamps(small_df, 42) == {
        ts for ts in get_holdout_timestamps(large_df, 42) if ts < at(300)
    }
    assert get_holdout_timestamps(small_df, 42) != get_holdout_timestamps(small_df, 43)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("extra_bytes", [0, MAX_BROADCAST_BYTES])
def test_stations_are_indexed_with_and_without_broadcast(spark, extra_bytes):
    def make_stations_df(*stations):
        return history(spark, [history_row(station=station) for station in stations])

    index = StationIndex.fit(make_stations_df("b", "é", "é", "B", "", "b "))
    index = replace(index, size_bytes=index.size_bytes + extra_bytes)
    encoded_df = index.encode(make_stations_df("é", "", "B", "b ", "new", None))
    expected = [(0, "é"), (1, ""), (2, "B"), (4, "b "), (5, None), (5, "new")]
    assert values(encoded_df, "station_idx", "station") == expected
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (extra_bytes == 0)


def test_reloaded_model_scores_match_fitted_model(spark, tmp_path):
    model = AnomalyModel.train(
        features.labelled_rows(make_history_with_anomalies(spark)), SMALL_MODEL_SETTINGS
    )
    model.save(str(tmp_path))
    loaded_model = AnomalyModel.load(spark, str(tmp_path))
    unseen_df = history(
        spark, [history_row(0, 50.0, "unseen"), history_row(0, 50.07, None)]
    )
    assert values(loaded_model.score(unseen_df), "p_anom") == values(
        model.score(unseen_df), "p_anom"
    )
    assert values(loaded_model.score(unseen_df), "frequency_hz", "prediction") == [
        (50.0, 0),
        (50.07, 1),
    ]
    assert (loaded_model.version, loaded_model.label_counts) == (1, {0: 400, 1: 200})


def test_forest_is_independent_of_partitioning(stored):
    history_df = load(stored.spark, stored.folder, "telemetry_history")
    forest_a, forest_b = (
        fit_classifier(history_df.repartition(n), SMALL_MODEL_SETTINGS).forest
        for n in (1, 13)
    )
    assert (
        forest_a.toDebugString.splitlines()[1:]
        == forest_b.toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize("max_rows", [5_000, TrainingSettings.max_training_rows])
def test_reported_model_detects_stale_only_anomalies(stored, tmp_path, max_rows):
    history_df = load(stored.spark, stored.folder, "telemetry_history")
    report = train_classifier(
        history_df, str(tmp_path), TrainingSettings(max_training_rows=max_rows)
    )
    scored_rows = rows(
        report.model.score(features.split(features.labelled_rows(history_df))[1])
    )
    stale_only_rows = [
        row for row in scored_rows if row["label"] and row["dev_abs_hz"] < 0.02
    ]
    assert (
        sum(row["prediction"] for row in stale_only_rows)
        >= 0.9 * len(stale_only_rows)
        > 100
    )
    assert report.auc == pytest.approx(
        brute_force.area_under_roc(scored_rows, "p_anom")
    )
    predictions = {
        (row["label"], row["prediction"], row["p_anom"]) for row in scored_rows
    }
    assert (
        len(report.predictions) == 20
        and set(map(tuple, report.predictions)) <= predictions
    )


def test_training_reads_each_history_row_once(spark, tmp_path):
    counted_df, rows_read = with_read_counter(make_history_with_anomalies(spark))
    train_classifier(counted_df, str(tmp_path), SMALL_MODEL_SETTINGS)
    assert rows_read.value == 600


def test_tuning_saves_best_model(spark, tmp_path):
    scores_df = tune_classifier(make_history_with_anomalies(spark), str(tmp_path))
    saved_model = AnomalyModel.load(spark, str(tmp_path))
    best = values(scores_df.filter("is_best"), "trees", "max_depth", "row_count")
    assert best == [
        (
            saved_model.forest.getNumTrees,
            saved_model.forest.getMaxDepth(),
            saved_model.stations.rows,
        )
    ]


def test_scorer_publishes_anomalous_reading_and_quarantines_invalid_records(
    spark, tmp_path
):
    site = Site(str(tmp_path))
    fit_classifier(make_history_with_anomalies(spark), SMALL_MODEL_SETTINGS).save(
        site.model
    )
    anomaly = telemetry(0, 50.0625, d="x", source_ts_raw="clock")
    arrivals = [(0, anomaly), (0, telemetry()), (0, telemetry(dt=None)), (0, "{cut")]
    topic = site.topic(names.TELEMETRY_TOPIC)
    outputs = DetectorOutputs.for_model(site)
    topic.publish(log(spark, arrivals), "all")
    stream_settings = StreamSettings.backfill(site.checkpoint("scorer"))
    await_all(start_scorer(spark, topic, site.model, outputs, stream_settings))

    [published_alert] = map(json.loads, values(outputs.topic.read(spark), "payload"))
    assert published_alert["raw"] == {
        "frequency_hz": 50.0625,
        "deviation_hz": 0.0625,
        "dev_abs_hz": 0.0625,
        "phase_deg": 10.0,
        "dt": 1.0,
        "p_anom": max(values(outputs.table.read(spark), "p_anom")),
        "source_ts_raw": "clock",
        "ingest_ts": at(0).isoformat(),
        "d": "x",
    }
    quarantined = values(outputs.set_aside.read(spark), "offset_no", "reason")
    assert quarantined == [(2, "missing_feature"), (3, "malformed")]


def test_rescoring_overwrites_previous_parquet_output(spark, tmp_path):
    site = Site(str(tmp_path))
    fit_classifier(make_history_with_anomalies(spark), SMALL_MODEL_SETTINGS).save(
        site.model
    )
    for _ in range(2):
        rescore_history(
            make_history_with_anomalies(spark), site.model, site.table("scores")
        )
    assert spark.read.parquet(site.table("scores")).count() == 600


def test_failed_retraining_keeps_the_old_model(spark, tmp_path):
    site = Site(str(tmp_path))
    import_history(make_history_with_anomalies(spark), site.history)
    assert retrain(spark, site, SMALL_MODEL_SETTINGS)
    assert not retrain(spark, site, replace(SMALL_MODEL_SETTINGS, warn_hz=1.0))
    assert AnomalyModel.load(spark, site.model).version == 1


def test_larger_parameter_grid_does_not_increase_reads(spark):
    def count_rows_read(depths):
        counted_df, rows_read = with_read_counter(
            features.labelled_rows(make_history_with_anomalies(spark))
        )
        validation.tune(counted_df, trees=[2], depths=depths, folds=2)
        return rows_read.value

    assert count_rows_read([1, 2]) == count_rows_read([1])


def test_tuning_requires_both_labels(spark):
    with pytest.raises(TooFewLabelsError):
        validation.tune(features.labelled_rows(history(spark, [history_row()])))


def test_forward_validation_auc_is_null_when_a_class_is_missing(spark):
    records = [
        history_row(0, 50.0),
        history_row(86_400, 50.0, "B"),
        history_row(86_401, 50.1, "B"),
    ]
    result_df = validation.forward_validation(
        features.labelled_rows(history(spark, records))
    )
    metrics = values(
        result_df, "train_rows", "test_rows", "test_anomalies", "unseen_stations", "auc"
    )
    assert metrics == [(0, 1, 0, 1, None), (1, 2, 1, 1, None)]


def test_early_warning_features_do_not_leak_future_data(spark):
    def build_cases_up_to_cutoff(future_frequency):
        frequencies = [50.0, 50.004, 50.009, 50.015, future_frequency]
        records = [
            history_row(10 * step - 30, frequency)
            for step, frequency in enumerate(frequencies)
        ]
        cases_df = early_warning.cases(get_station_readings(history(spark, records)))
        return cases_df.filter(cases_df.event_ts <= at(0))

    normal_df = build_cases_up_to_cutoff(50.01)
    anomalous_df = build_cases_up_to_cutoff(50.03)
    assert values(normal_df, *early_warning.FEATURES) == values(
        anomalous_df, *early_warning.FEATURES
    )
    assert (values(normal_df, "label"), values(anomalous_df, "label")) == (
        [0] * 4,
        [1] * 4,
    )
