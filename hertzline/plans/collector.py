"""Queries on the standalone collector's JSON Lines output."""

from pyspark.sql import DataFrame, SparkSession

from hertzline import names
from hertzline.jobs import loading
from hertzline.operators import collector
from hertzline.operators.telemetry import history_rows
from hertzline.sources.dataset import load, load_stream
from hertzline.sources.site import Site
from hertzline.streaming.failover import start_failover
from hertzline.streaming.runner import StreamSettings, await_all


def collector_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one collector JSON line per fetched poll."""
    path = Site.scratch(spark, "collector").table("lines")
    return loading.write_collector_lines(load(spark, data_dir, "poll_messages"), path)


def collector_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load collector lines into a typed table and flag invalid records."""
    site = Site.scratch(spark, "collector")
    lines_df = load(spark, data_dir, "collector_lines")
    return loading.load_collector_lines(
        lines_df, site.table("typed"), site.table("malformed")
    )


def collector_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each collector reading to its station's nearest archived reading by timestamp."""
    return collector.match_nearest_history(
        load(spark, data_dir, "collector_lines"),
        load(spark, data_dir, "telemetry_history"),
    )


def collector_failover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream collector lines to the telemetry topic and return its records as archive rows."""
    site = Site.scratch(spark, "failover")
    telemetry_topic = site.topic(names.TELEMETRY_TOPIC)
    stream_settings = StreamSettings.backfill(site.checkpoint("failover"))
    lines_df = load_stream(spark, data_dir, "collector_lines")
    history_df = load(spark, data_dir, "telemetry_history")
    await_all(
        start_failover(lines_df, telemetry_topic, stream_settings, history=history_df)
    )
    return history_rows(telemetry_topic.read(spark))
