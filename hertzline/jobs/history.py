"""Archive maintenance. Every job that modifies the archive can be interrupted and rerun."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline.functions.times import collect_distinct_dates
from hertzline.operators import collector, history, polls
from hertzline.operators.joins import join_lookup
from hertzline.operators.telemetry import build_republish_records
from hertzline.session import cached, materialize, spread
from hertzline.settings import IngestSettings
from hertzline.sources.archive import (
    record_mispartitioned_days,
    open_archive,
    read_near_events,
)
from hertzline.sources.folders import new_commit_id
from hertzline.sources.tables import SnapshotTable
from hertzline.sources.topics import Topic


def import_history(df: DataFrame, history_path: str) -> None:
    """Append external history rows to the archive unchanged."""
    record_mispartitioned_days(df, history_path)
    open_archive(history_path).append(df, new_commit_id("import"))


def rebuild(
    polls_df: DataFrame,
    history_path: str,
    dead_letter_path: str,
    settings: IngestSettings = IngestSettings(),
) -> None:
    """Reprocess the stored polls and overwrite the archive and its dead-letter table."""
    with cached(polls.parse_polls(spread(polls_df))) as parsed_df:
        open_archive(history_path).replace(
            polls.extract_poll_readings(parsed_df, settings)
        )
        SnapshotTable(dead_letter_path).replace(polls.dead_letters(parsed_df))


def merge_log(log_df: DataFrame, history_path: str) -> None:
    """Append telemetry log records missing from the archive, without modifying existing files."""
    archive = open_archive(history_path)
    archive.settle(log_df.sparkSession)
    with cached(history.extract_deduplicated_rows(spread(log_df))) as incoming_df:
        new_df = history.find_new_rows(
            incoming_df, read_near_events(incoming_df, history_path)
        )
        archive.append(new_df, new_commit_id("merge"))


def backfill_from_collector(lines_df: DataFrame, history_path: str) -> DataFrame:
    """Backfill gaps in the archive with collector readings and return the added rows."""
    archive = open_archive(history_path)
    archive.settle(lines_df.sparkSession)
    with cached(collector.deduplicate_readings(lines_df)) as readings_df:
        nearby_df = read_near_events(readings_df, history_path, collector.GAP_TOLERANCE)
        backfill_df = materialize(
            collector.filter_to_history_gaps(readings_df, nearby_df), "fill"
        )
    archive.append(backfill_df, new_commit_id("fill"))
    return backfill_df


def compact(
    spark: SparkSession, history_path: str, days: Collection[date] | None = None
) -> None:
    """Compact the given daily partitions (all by default) and drop exact duplicate rows."""
    open_archive(history_path).rewrite(spark, DataFrame.distinct, days)


def compact_and_report(
    spark: SparkSession, history_path: str, days: Collection[date] | None = None
) -> DataFrame:
    """Compact the archive and return before-and-after statistics for each daily partition."""
    archive = open_archive(history_path)
    before = (
        archive.read(spark, days)
        .groupBy("event_date")
        .agg(F.count("*").alias("rows_before"))
    )
    before = materialize(before, "days")
    compact(spark, history_path, days)
    after = history.summarize_days(archive.read_with_files(spark, days))
    return join_lookup(before, after, ["event_date"]).withColumnsRenamed(
        {"row_count": "rows_after", "files": "files_after"}
    )


def repair_clocks(spark: SparkSession, history_path: str) -> None:
    """Correct rows timestamped in station local time and move them to the right daily partition.

    Only the source and target partitions of corrected rows are rewritten, all in a single swap.
    """
    archive = open_archive(history_path)
    archive.settle(spark)
    archived_df = archive.read(spark).withColumn("filed_under", F.col("event_date"))
    repaired_df = history.with_repaired_clocks(archived_df).filter(
        F.col("lead_hours").isNotNull()
    )
    if days := collect_distinct_dates(
        repaired_df, F.col("filed_under"), F.col("event_date")
    ):
        archive.rewrite(spark, history.with_repaired_clocks, days, across_days=True)


def republish(df: DataFrame, topic: Topic) -> DataFrame:
    """Republish archived rows as telemetry and return them with their payloads.

    In a folder-backed topic, each message's event time is used as its arrival time.
    """
    records_df = build_republish_records(df)
    messages_df = records_df.select(F.col("event_ts").alias("appended_at"), "payload")
    topic.publish(messages_df, new_commit_id("republish"), in_order=True)
    return records_df
