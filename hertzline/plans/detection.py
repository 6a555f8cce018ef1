"""Queries that run the rule detector and the deviation detector."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline import names
from hertzline.operators import offsets, rules
from hertzline.operators.alerts import ENVELOPE_COLUMNS, decode_alerts
from hertzline.session import materialize, spread
from hertzline.sources.alert_store import open_alert_store
from hertzline.sources.dataset import load, open_telemetry_source
from hertzline.sources.site import Site
from hertzline.sources.topics import EARLIEST, StartPosition
from hertzline.streaming.detectors import (
    DetectorOutputs,
    start_deviation_detector,
    start_rule_detector,
)
from hertzline.streaming.runner import StreamSettings, await_all

_ALERT_COLUMNS = ["partition_no", "offset_no", "alert_type", "severity", "station"]


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.candidates(
        rules.inspect_records(spread(load(spark, data_dir, "telemetry_topic")))
    )


def _run_rule_detector(
    spark: SparkSession,
    data_dir: str,
    start_position: StartPosition = EARLIEST,
    wall_clock: bool = False,
) -> DataFrame:
    site = Site.scratch(spark, "rules")
    source = open_telemetry_source(data_dir)
    outputs = replace(DetectorOutputs.for_rules(site), store=None)
    stream_settings = StreamSettings(
        site.checkpoint("rule_detector"), start_position, until_caught_up=True
    )
    await_all(
        start_rule_detector(
            spark, source, outputs, stream_settings, wall_clock=wall_clock
        )
    )
    return outputs.table.read(spark).select(*_ALERT_COLUMNS, "alert_generated_at")


def rule_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule detector on the telemetry, using arrival time for event age and cooldown."""
    return _run_rule_detector(spark, data_dir)


def rule_alerts_resume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the rule detector from its consumer group's committed offsets."""
    commits_df = load(spark, data_dir, "offset_commits")
    start_position = offsets.get_group_offsets(commits_df, names.RULE_DETECTOR_GROUP)
    return _run_rule_detector(spark, data_dir, start_position)


def rule_alerts_wall_clock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule detector in live mode, using wall-clock time for event age and cooldown."""
    return _run_rule_detector(spark, data_dir, wall_clock=True)


def store_rule_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rule alerts to the alert store and return all stored alerts, flagging new ones."""
    site = Site.scratch(spark, "stored-rules")
    store = open_alert_store(site.alert_store)
    existing_df = load(spark, data_dir, "alert_index")
    store.upsert(existing_df, "import")
    outputs = DetectorOutputs.for_rules(site)
    stream_settings = StreamSettings.on_site(
        site, "rule_detector", until_caught_up=True
    )
    await_all(
        start_rule_detector(
            spark, open_telemetry_source(data_dir), outputs, stream_settings
        )
    )
    existing_ids_df = existing_df.select("doc_id", F.lit(False).alias("is_new"))
    flagged_df = (
        store.read(spark)
        .join(existing_ids_df, "doc_id", "left")
        .fillna({"is_new": True})
    )
    return flagged_df.select(
        "doc_id", "is_new", *ENVELOPE_COLUMNS, "raw.frequency_hz", "raw.ingest_ts"
    )


def rule_alert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate alerts and their measured values before cooldown suppression."""
    return _candidates(spark, data_dir).select(*_ALERT_COLUMNS, *rules.MEASURED)


def rule_alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full document and JSON message for each alert the rule detector emits."""
    return rules.sent_documents(materialize(_candidates(spark, data_dir), "candidates"))


def rule_alerts_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rules and cooldown against the full archive using event time."""
    return rules.backtest(load(spark, data_dir, "telemetry_history"))


def rule_settings_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each stored settings profile would raise and send."""
    profiles = rules.read_profiles(load(spark, data_dir, "rule_settings"))
    return rules.compare_profiles(
        spread(load(spark, data_dir, "telemetry_topic")), profiles
    )


def deviation_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deviation detector on the telemetry and return the published alerts."""
    site = Site.scratch(spark, "deviations")
    alert_topic = site.topic(names.DEVIATION_ALERT_TOPIC)
    stream_settings = StreamSettings.backfill(site.checkpoint("deviations"))
    await_all(
        start_deviation_detector(
            spark, open_telemetry_source(data_dir), alert_topic, stream_settings
        )
    )
    output_columns = [name for name in ENVELOPE_COLUMNS if name != "alert_generated_at"]
    return decode_alerts(alert_topic.read(spark), *output_columns, "raw").select(
        "partition_no",
        "offset_no",
        *output_columns,
        "raw.frequency_hz",
        "raw.deviation_hz"
    )
