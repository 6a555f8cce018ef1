"""Streaming detector jobs: rule alerts with a cooldown, deviation thresholds, and model scoring."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hertzline import names
from hertzline.ml.classifier import AnomalyModel
from hertzline.operators import detectors, rules
from hertzline.operators.alerts import to_alert_documents
from hertzline.operators.telemetry import select_quarantined_records, validate_telemetry
from hertzline.schemas import (
    ALERT_DOCUMENT_SCHEMA,
    LOG_RECORD_SCHEMA,
    QUARANTINE_SCHEMA,
    RULE_ALERT_SCHEMA,
    STRING,
    TIMESTAMP,
    PREDICTION_SCHEMA,
    build_schema,
)
from hertzline.session import cached, run_concurrently
from hertzline.settings import DeviationSettings, RuleSettings, ScoringSettings
from hertzline.sources.alert_store import open_alert_store
from hertzline.sources.site import Site
from hertzline.sources.tables import AppendTable, KeyedTable
from hertzline.sources.topics import Log, Topic
from hertzline.streaming.positions import PartitionOffsets, ConsumerGroup
from hertzline.streaming.runner import StreamSettings, start_job

log = logging.getLogger(__name__)

_TIMER_SCHEMA = build_schema(
    station=STRING, alert_type=STRING, alert_generated_at=TIMESTAMP
)


@dataclass(frozen=True)
class DetectorOutputs:
    """A detector's sinks: an alert topic, a results table, and a quarantine table.

    The rule detector also upserts its alerts into the alert ``store``, if one is configured.
    """

    topic: Topic
    table: AppendTable
    set_aside: AppendTable
    store: KeyedTable | None = None

    @classmethod
    def for_rules(cls, site: Site) -> "DetectorOutputs":
        """Return the default sinks for the rule detector."""
        return cls(
            site.topic(names.RULE_ALERT_TOPIC),
            AppendTable(site.table("rule_alerts"), RULE_ALERT_SCHEMA),
            AppendTable(site.table("rule_rejects"), QUARANTINE_SCHEMA),
            open_alert_store(site.alert_store),
        )

    @classmethod
    def for_model(cls, site: Site) -> "DetectorOutputs":
        """Return the default sinks for the model scorer."""
        return cls(
            site.topic(names.MODEL_ALERT_TOPIC),
            AppendTable(site.table("scores"), PREDICTION_SCHEMA),
            AppendTable(site.table("unscored"), QUARANTINE_SCHEMA),
        )


def start_deviation_detector(
    spark: SparkSession,
    telemetry: Log,
    alert_topic: Topic,
    stream: StreamSettings,
    settings: DeviationSettings = DeviationSettings(),
) -> StreamingQuery:
    """Start publishing an alert for every record whose deviation reaches a threshold."""
    alerts_df = detectors.detect_deviation_alerts(
        stream.read(spark, telemetry), settings
    )
    return start_job(
        alerts_df.select(*LOG_RECORD_SCHEMA.names), alert_topic.publish, stream
    )


def _build_rule_messages(alerts_df: DataFrame) -> DataFrame:
    """Convert rule alerts to topic messages.

    One record can trigger several alerts, so each rule publishes to its own partitions.
    """
    rule_index = F.array_position(F.lit(list(rules.REASONS)), F.col("alert_type")) - 1
    return alerts_df.select(
        (F.col("partition_no") * len(rules.REASONS) + rule_index).alias("partition_no"),
        "offset_no",
        F.col("alert_generated_at").alias("appended_at"),
        F.col("message").alias("payload"),
    )


def _build_rule_documents(alerts_df: DataFrame) -> DataFrame:
    """Build the same alert documents and IDs that an indexer would produce from a folder topic."""
    messages_df = _build_rule_messages(alerts_df).withColumn(
        "topic", F.lit(names.RULE_ALERT_TOPIC)
    )
    return (
        to_alert_documents(messages_df)
        .select(*ALERT_DOCUMENT_SCHEMA.names)
        .dropDuplicates(["doc_id"])
    )


def _quarantine_records(records: DataFrame, table: AppendTable, commit_id: str) -> None:
    with cached(records):
        table.append(records, commit_id)
        for reason, count in records.groupBy("reason").count().collect():
            log.warning("%d records set aside as %s", count, reason)


def start_rule_detector(
    spark: SparkSession,
    telemetry: Log,
    outputs: DetectorOutputs,
    stream: StreamSettings,
    settings: RuleSettings = RuleSettings(),
    wall_clock: bool = False,
) -> StreamingQuery:
    """Start publishing rule alerts, at most one per station and alert type per cooldown period.

    Cooldowns use the record's arrival time or, with ``wall_clock``, the micro-batch timestamp.
    Records are evaluated in arrival order. A record is late if it is delivered after a later record
    has already triggered the same kind of alert. Late and malformed records are quarantined and
    counted.

    Cooldown timers are stored in a table under the checkpoint. Keyed state would route all alerts
    for a hot station through one task; the table lets every micro-batch use the skew-aware cooldown
    logic instead. Timers are written last, so a retried batch sees the same state as its first
    attempt.
    """
    timer_table = KeyedTable(
        f"{stream.checkpoint}/timers", _TIMER_SCHEMA, rules.COOLDOWN_KEY, fold_every=50
    )
    consumer_group = ConsumerGroup(stream, names.RULE_DETECTOR_GROUP)

    def emit_alerts(
        findings_df: DataFrame,
        get_offsets: Callable[[], PartitionOffsets],
        commit_id: str,
    ) -> None:
        session = findings_df.sparkSession
        last_sent_df = timer_table.read(session)
        alerts_df = rules.sent_documents(
            findings_df.filter("is_object"), settings, last_sent_df
        )
        quarantined_df = rules.unjudged(findings_df, settings, last_sent_df)
        with cached(alerts_df, now=True):
            actions = [
                get_offsets,
                partial(
                    outputs.topic.publish, _build_rule_messages(alerts_df), commit_id
                ),
                partial(outputs.table.append, alerts_df, commit_id),
                partial(
                    _quarantine_records, quarantined_df, outputs.set_aside, commit_id
                ),
            ]
            if outputs.store:
                actions.append(
                    partial(
                        outputs.store.upsert,
                        _build_rule_documents(alerts_df),
                        commit_id,
                    )
                )
            end_offsets, *_ = run_concurrently(session, actions)
            consumer_group.commit(session, end_offsets, commit_id)
            latest_alert_ts = F.max("alert_generated_at").alias("alert_generated_at")
            timer_table.upsert(
                alerts_df.groupBy(*rules.COOLDOWN_KEY).agg(latest_alert_ts), commit_id
            )

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        if timer_table.has_commit(batch_df.sparkSession, commit_id):
            return
        records_df = rules.inspect_records(stream.spread(batch_df), "clock")
        with cached(rules.findings(records_df, settings)) as findings_df:
            emit_alerts(
                findings_df,
                partial(consumer_group.positions_after, batch_df, commit_id),
                commit_id,
            )

    # Evaluate the wall clock in the streaming query so a retried micro-batch gets the same value.
    clock_col = F.current_timestamp() if wall_clock else F.col("appended_at")
    return start_job(
        stream.read(spark, telemetry).withColumn("clock", clock_col),
        process_batch,
        stream,
    )


def start_scorer(
    spark: SparkSession,
    telemetry: Log,
    model_path: str,
    outputs: DetectorOutputs,
    stream: StreamSettings,
    settings: ScoringSettings = ScoringSettings(),
) -> StreamingQuery:
    """Start scoring with the latest saved model. Restart the job to load a newer version.

    Every score is stored with the model version; only anomalies are published.
    """
    model = AnomalyModel.load(spark, model_path)
    provenance_cols = {
        "model_version": F.lit(model.version),
        "history_rows": F.lit(model.history_rows).cast("long"),
    }

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        with cached(validate_telemetry(stream.spread(batch_df))) as validated_df:
            scored_df = model.score(
                validated_df.filter(F.col("fault").isNull()).drop("payload")
            )
            with cached(
                detectors.with_model_classification(scored_df, settings), now=True
            ) as classified_df:
                predictions_df = classified_df.withColumns(provenance_cols).select(
                    *PREDICTION_SCHEMA.names
                )
                writes = [
                    partial(
                        outputs.topic.publish,
                        detectors.build_model_alerts(classified_df),
                        commit_id,
                    ),
                    partial(outputs.table.append, predictions_df, commit_id),
                    partial(
                        outputs.set_aside.append,
                        select_quarantined_records(validated_df),
                        commit_id,
                    ),
                ]
                run_concurrently(batch_df.sparkSession, writes)

    return start_job(stream.read(spark, telemetry), process_batch, stream)
