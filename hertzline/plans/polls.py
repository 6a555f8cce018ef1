"""Queries for poll message ingestion and poller health."""

from pyspark.sql import DataFrame, SparkSession

from hertzline.jobs import loading
from hertzline.operators import polls
from hertzline.operators.telemetry import NUMBER_FIELDS
from hertzline.session import spread
from hertzline.sources.dataset import load, open_poll_source
from hertzline.sources.site import Site
from hertzline.streaming import monitors, operations
from hertzline.streaming.ingest import IngestOutputs, start_ingest
from hertzline.streaming.runner import StreamSettings, await_all


def _load_parsed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.parse_polls(spread(load(spark, data_dir, "poll_messages")))


def ingest_polls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return each poll's reading or dead-letter reason."""
    site = Site.scratch(spark, "ingest")
    outputs = IngestOutputs.at(site)
    settings = StreamSettings.backfill(site.checkpoint("ingest"))
    await_all(start_ingest(spark, open_poll_source(data_dir), outputs, settings))
    failed_df = outputs.dead_letters.table.read(spark).select("poll_id", "dlq_reason")
    valid_df = outputs.telemetry.table.read(spark).select(
        "poll_id", "event_ts", "source_ts_raw", "station", "d", *NUMBER_FIELDS
    )
    return failed_df.unionByName(valid_df, allowMissingColumns=True)


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed poll with its reason, tag and full message."""
    table = IngestOutputs.at(Site.scratch(spark, "dead-letters")).dead_letters.table
    loading.store_dead_letters(load(spark, data_dir, "poll_messages"), table)
    return table.read(spark)


def raw_poll_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired message and candidate frequencies of every valid poll."""
    table = IngestOutputs.at(Site.scratch(spark, "raw")).raw.table
    loading.store_raw_records(load(spark, data_dir, "poll_messages"), table)
    return table.read(spark)


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from truncated or malformed messages where possible."""
    path = Site.scratch(spark, "recovery").table("recovered")
    return loading.recover_dead_letters(
        polls.dead_letters(_load_parsed_polls(spark, data_dir)), path
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls for each poller."""
    return polls.find_outages(load(spark, data_dir, "poll_messages"))


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when polls succeeded but kept returning the same stale reading for a station."""
    return polls.find_stale_feeds(_load_parsed_polls(spark, data_dir))


def frequency_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which XML elements held the frequency per day and source, to detect format changes."""
    return polls.summarize_element_usage(_load_parsed_polls(spark, data_dir))


def poll_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls into the live table of outcomes per source and hour."""
    site = Site.scratch(spark, "health")
    path = site.table("health")
    settings = StreamSettings.backfill(site.checkpoint("health"))
    await_all(
        monitors.start_health_monitor(spark, open_poll_source(data_dir), path, settings)
    )
    return monitors.open_health_table(path).read(spark)


def polls_to_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls through ingest, the archiver and both rule detectors, then reconcile each poll."""
    site = Site.scratch(spark, "monitoring")
    operations.run_monitoring(
        spark, open_poll_source(data_dir), site, until_caught_up=True
    )
    return operations.reconcile_polls(spark, site)
