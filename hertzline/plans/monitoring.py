"""Queries that stream a stored log into a live monitoring table and return that table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hertzline import names
from hertzline.sources.dataset import open_alert_source, open_telemetry_source
from hertzline.sources.site import Site
from hertzline.sources.topics import Log, MergedTopics
from hertzline.streaming import monitors
from hertzline.streaming.runner import StreamSettings, await_all


def _run_monitor_to_completion(
    spark: SparkSession, source: Log, start_monitor: Callable[..., StreamingQuery]
) -> str:
    """Run a monitor over the entire source and return the path of its output table."""
    site = Site.scratch(spark, start_monitor.__name__.removeprefix("start_"))
    path = site.table("live")
    settings = StreamSettings.backfill(site.checkpoint("monitor"))
    await_all(start_monitor(spark, source, path, settings))
    return path


def frequency_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency statistics per grid over five-minute windows that slide every minute."""
    path = _run_monitor_to_completion(
        spark, open_telemetry_source(data_dir), monitors.start_windows
    )
    return monitors.open_window_table(path).read(spark)


def station_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and state for each station."""
    path = _run_monitor_to_completion(
        spark, open_telemetry_source(data_dir), monitors.start_status
    )
    return monitors.open_status_table(path).read(spark)


def station_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a minute in each station's telemetry."""
    path = _run_monitor_to_completion(
        spark, open_telemetry_source(data_dir), monitors.start_silences
    )
    return monitors.open_silence_table(path).read(spark)


def alert_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts from all detectors into incidents per station."""
    path = _run_monitor_to_completion(
        spark, open_alert_source(data_dir), monitors.start_incidents
    )
    return monitors.open_incident_table(path).read(spark).drop("detector_names")


def alert_confirmation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the model alerts that confirm each frequency alert from the rule detector."""
    topics = (names.RULE_ALERT_TOPIC, names.MODEL_ALERT_TOPIC)
    alert_source = MergedTopics(
        [open_alert_source(data_dir, topic) for topic in topics]
    )
    path = _run_monitor_to_completion(spark, alert_source, monitors.start_confirmations)
    return monitors.open_confirmation_table(path).read(spark)
