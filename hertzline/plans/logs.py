"""Queries for topic data quality and consumer lag."""

from pyspark.sql import DataFrame, SparkSession

from hertzline import names
from hertzline.jobs import loading
from hertzline.operators import lateness, offsets, telemetry
from hertzline.session import spread
from hertzline.sources.dataset import load, open_telemetry_source
from hertzline.sources.site import Site
from hertzline.streaming.dedup import start_dedup
from hertzline.streaming.runner import StreamSettings, await_all


def _load_all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "telemetry_topic").union(
        load(spark, data_dir, "alert_topic")
    )


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid or incomplete telemetry records and return each with its reason."""
    path = Site.scratch(spark, "quarantine").table("quarantine")
    return loading.quarantine_telemetry(load(spark, data_dir, "telemetry_topic"), path)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile telemetry payload fields and their JSON types to detect schema drift."""
    return telemetry.profile_fields(spread(load(spark, data_dir, "telemetry_topic")))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each topic partition."""
    return offsets.find_offset_gaps(_load_all_logs(spark, data_dir))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's pending record count and oldest pending timestamp."""
    return offsets.compute_backlog(
        _load_all_logs(spark, data_dir), load(spark, data_dir, "offset_commits")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag at every offset commit, to show when it fell behind."""
    return offsets.compute_lag_history(
        _load_all_logs(spark, data_dir), load(spark, data_dir, "offset_commits")
    )


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late records a watermark would drop, per source and watermark delay."""
    return lateness.count_late_records(spread(load(spark, data_dir, "telemetry_topic")))


def telemetry_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the telemetry stream into the clean topic and return its records."""
    site = Site.scratch(spark, "dedup")
    clean_topic = site.topic(names.CLEAN_TELEMETRY_TOPIC)
    settings = StreamSettings.backfill(site.checkpoint("dedup"))
    await_all(
        start_dedup(spark, open_telemetry_source(data_dir), clean_topic, settings)
    )
    return telemetry.decode_telemetry(
        clean_topic.read(spark), "station", "event_ts"
    ).select(
        "partition_no", "offset_no", "appended_at", "station", "event_ts", "payload"
    )
