"""Streaming job that archives telemetry."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hertzline.operators.telemetry import history_rows
from hertzline.sources.archive import open_archive
from hertzline.sources.topics import Log
from hertzline.streaming.runner import StreamSettings, start_job


def start_archiver(
    spark: SparkSession, telemetry: Log, history_path: str, stream: StreamSettings
) -> StreamingQuery:
    """Start appending telemetry to the date-partitioned archive with exactly-once semantics.

    Spark's built-in file sink is avoided because readers would rely on its metadata log and miss
    files that the merge, fill and compaction jobs write to the same directory.
    """
    history_df = history_rows(stream.read(spark, telemetry))
    return start_job(
        history_df, partial(open_archive(history_path).append, rebalance=False), stream
    )
