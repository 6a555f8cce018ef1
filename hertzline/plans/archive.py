"""Queries that build, backfill, read and validate the archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline import names
from hertzline.jobs import history as upkeep
from hertzline.jobs import summaries
from hertzline.operators import history, telemetry
from hertzline.operators.joins import join_lookup
from hertzline.schemas import HISTORY_SCHEMA
from hertzline.sources.archive import open_archive, read_time_range
from hertzline.sources.dataset import (
    load,
    find_partitioned_archive,
    open_telemetry_source,
)
from hertzline.sources.site import Site
from hertzline.streaming.archiver import start_archiver
from hertzline.streaming.runner import StreamSettings, await_all

RANGE_START = datetime(2024, 2, 28, 6, tzinfo=UTC)
RANGE_END = datetime(2024, 3, 1, 18, tzinfo=UTC)


def _create_working_archive(spark: SparkSession, data_dir: str) -> str:
    """Copy the read-only source history into a scratch archive and return its path."""
    path = Site.scratch(spark, "archive").history
    upkeep.import_history(load(spark, data_dir, "telemetry_history"), path)
    return path


def archive_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming archiver on the telemetry and return the archived rows."""
    site = Site.scratch(spark, "archive")
    stream_settings = StreamSettings.backfill(site.checkpoint("archiver"))
    await_all(
        start_archiver(
            spark, open_telemetry_source(data_dir), site.history, stream_settings
        )
    )
    return open_archive(site.history).read(spark)


def history_range_read(
    spark: SparkSession,
    data_dir: str,
    since: datetime = RANGE_START,
    until: datetime = RANGE_END,
) -> DataFrame:
    """Read a time range from the date-partitioned archive using partition pruning."""
    path = find_partitioned_archive(spark, data_dir) or _create_working_archive(
        spark, data_dir
    )
    return read_time_range(spark, path, since, until)


def history_rebuild_from_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the archive in one batch from the stored polls."""
    site = Site.scratch(spark, "rebuild")
    upkeep.rebuild(
        load(spark, data_dir, "poll_messages"), site.history, site.table("dead_letters")
    )
    return open_archive(site.history).read(spark)


def history_merge_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full telemetry log into the archive and return all rows tagged by origin."""
    path = _create_working_archive(spark, data_dir)
    archive = open_archive(path)
    old_files_df = archive.read_with_files(spark).select(
        "file_name", F.lit("history").alias("origin")
    )
    upkeep.merge_log(load(spark, data_dir, "telemetry_topic"), path)
    merged_df = join_lookup(
        archive.read_with_files(spark), old_files_df.distinct(), ["file_name"]
    )
    return merged_df.fillna({"origin": "topic"}).drop("file_name")


def history_fill_from_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archive gaps from collector lines and return the inserted rows."""
    lines_df = load(spark, data_dir, "collector_lines")
    inserted_df = upkeep.backfill_from_collector(
        lines_df, _create_working_archive(spark, data_dir)
    )
    return inserted_df.select(
        "station", "event_ts", "event_date", *telemetry.MEASUREMENT_COLUMNS, "ingest_ts"
    )


def history_clock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert timestamps recorded in local time to UTC and return the repaired archive."""
    path = _create_working_archive(spark, data_dir)
    upkeep.repair_clocks(spark, path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_SCHEMA.names)


def history_regular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's frequency to 10 seconds, linearly interpolating short gaps."""
    path = Site.scratch(spark, "series").table("regular_series")
    return summaries.write_regular_series(
        load(spark, data_dir, "telemetry_history"), path
    )


def history_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive as telemetry and return each row with its published message."""
    topic = Site.scratch(spark, "republish").topic(names.TELEMETRY_TOPIC)
    return upkeep.republish(load(spark, data_dir, "telemetry_history"), topic)


def history_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and data quality issues in the archive per day and source."""
    return history.compute_daily_quality(load(spark, data_dir, "telemetry_history"))


def station_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute archive coverage per station and day."""
    return history.compute_daily_coverage(load(spark, data_dir, "telemetry_history"))
