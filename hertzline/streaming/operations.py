"""Orchestration of multiple jobs on a single site."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline import names
from hertzline.jobs.training import train_classifier
from hertzline.ml.classifier import TooFewLabelsError
from hertzline.operators.alerts import decode_alerts
from hertzline.operators.history import DEDUP_KEYS
from hertzline.operators.joins import join_lookup
from hertzline.settings import (
    DeviationSettings,
    IngestSettings,
    RuleSettings,
    ScoringSettings,
    TrainingSettings,
)
from hertzline.sources.archive import read_history
from hertzline.sources.landing import PollSource
from hertzline.sources.site import Site
from hertzline.sources.topics import Log
from hertzline.streaming.archiver import start_archiver
from hertzline.streaming.detectors import (
    DetectorOutputs,
    start_deviation_detector,
    start_rule_detector,
    start_scorer,
)
from hertzline.streaming.indexer import start_indexer
from hertzline.streaming.ingest import IngestOutputs, start_ingest
from hertzline.streaming.runner import StreamSettings, await_all

log = logging.getLogger(__name__)


def run_monitoring(
    spark: SparkSession,
    source: PollSource,
    site: Site,
    until_caught_up: bool = False,
    ingest_settings: IngestSettings = IngestSettings(),
    deviation_settings: DeviationSettings = DeviationSettings(),
    rule_settings: RuleSettings = RuleSettings(),
    batch_size: int | None = None,
) -> None:
    """Run ingest, the archiver and both rule detectors, connected only by the telemetry topic.

    Each job has its own checkpoint, so any of them can later run independently. The rule detector
    also maintains the site's alert store and commits its offsets to the site.
    """

    def build_stream_settings(job_name: str) -> StreamSettings:
        return StreamSettings.on_site(site, job_name, until_caught_up, batch_size)

    outputs = IngestOutputs.at(site)
    telemetry = outputs.telemetry.topic
    ingest_query = start_ingest(
        spark, source, outputs, build_stream_settings("ingest"), ingest_settings
    )
    if until_caught_up:
        await_all(ingest_query)
    deviation_topic = site.topic(names.DEVIATION_ALERT_TOPIC)
    rule_outputs = DetectorOutputs.for_rules(site)
    await_all(
        ingest_query,
        start_rule_detector(
            spark,
            telemetry,
            rule_outputs,
            build_stream_settings("rule_detector"),
            rule_settings,
        ),
        start_deviation_detector(
            spark,
            telemetry,
            deviation_topic,
            build_stream_settings("deviations"),
            deviation_settings,
        ),
        start_archiver(
            spark, telemetry, site.history, build_stream_settings("archiver")
        ),
    )


def reconcile_polls(spark: SparkSession, site: Site) -> DataFrame:
    """Reconcile the outputs of ``run_monitoring`` by poll ID. Requires file-based topics."""
    outputs = IngestOutputs.at(site)
    poll_id = F.col("offset_no").alias("poll_id")
    archived = (
        read_history(spark, site.history)
        .groupBy(*DEDUP_KEYS)
        .agg(F.min("event_date").alias("archived_date"))
    )
    deviation_alerts = decode_alerts(
        site.topic(names.DEVIATION_ALERT_TOPIC).read(spark), "alert_type"
    )
    deviation_alerts = deviation_alerts.select(
        poll_id, F.col("alert_type").alias("deviation_alert")
    )
    alert_types = F.array_join(F.sort_array(F.collect_list("alert_type")), ",")
    rule_alerts = DetectorOutputs.for_rules(site).table.read(spark)
    valid_polls = (
        join_lookup(
            outputs.telemetry.table.read(spark).select("poll_id", *DEDUP_KEYS),
            archived,
            DEDUP_KEYS,
        )
        .drop(*DEDUP_KEYS)
        .join(deviation_alerts, "poll_id", "left")
        .join(
            rule_alerts.groupBy(poll_id).agg(alert_types.alias("rule_alerts")),
            "poll_id",
            "left",
        )
    )
    failed_polls = outputs.dead_letters.table.read(spark).select(
        "poll_id", "dlq_reason"
    )
    return failed_polls.unionByName(valid_polls, allowMissingColumns=True)


def retrain(
    spark: SparkSession, site: Site, settings: TrainingSettings = TrainingSettings()
) -> bool:
    """Retrain the site's model on its archive. On failure, keep the old model and return False."""
    try:
        train_classifier(read_history(spark, site.history), site.model, settings)
    except (TooFewLabelsError, PySparkException, Py4JJavaError):
        log.exception("training failed, so the saved model stays as it is")
        return False
    return True


def run_model_cycle(
    spark: SparkSession,
    telemetry: Log,
    site: Site,
    training_settings: TrainingSettings = TrainingSettings(),
    scoring_settings: ScoringSettings = ScoringSettings(),
    batch_size: int | None = None,
) -> None:
    """Retrain the model, then score and archive new telemetry and index the resulting alerts.

    Intended to run on a schedule. Each run resumes where the previous one stopped and trains on
    the records archived by earlier runs.
    """

    def build_stream_settings(job_name: str) -> StreamSettings:
        return StreamSettings.on_site(
            site, job_name, until_caught_up=True, batch_size=batch_size
        )

    retrain(spark, site, training_settings)
    outputs = DetectorOutputs.for_model(site)
    await_all(
        start_scorer(
            spark,
            telemetry,
            site.model,
            outputs,
            build_stream_settings("scorer"),
            scoring_settings,
        ),
        start_archiver(
            spark, telemetry, site.history, build_stream_settings("archiver")
        ),
    )
    rejects_path = site.table("index_rejects")
    await_all(
        start_indexer(
            spark,
            outputs.topic,
            site.alert_store,
            rejects_path,
            build_stream_settings("indexer"),
        )
    )
