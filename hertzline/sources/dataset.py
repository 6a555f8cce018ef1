"""Access to the data directory that holds the input tables of the named queries.

Each table is stored as ``<name>.parquet``. The directory may also be a site root, where jobs write
the logs, the archive and the alert store to their own paths.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hertzline import names, schemas
from hertzline.sources.alert_store import open_alert_store
from hertzline.sources.archive import open_archive
from hertzline.sources.folders import Folder
from hertzline.sources.landing import PollTable
from hertzline.sources.site import Site
from hertzline.sources.tables import AppendTable
from hertzline.sources.topics import FolderTopic, stream_folder

TABLES = {
    "poll_messages": schemas.POLL_SCHEMA,
    "telemetry_topic": schemas.LOG_RECORD_SCHEMA,
    "telemetry_history": schemas.HISTORY_SCHEMA,
    "collector_lines": schemas.COLLECTOR_LINE_SCHEMA,
    "alert_topic": schemas.LOG_RECORD_SCHEMA,
    "alert_index": schemas.ALERT_DOCUMENT_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMIT_SCHEMA,
    "rule_settings": schemas.RULE_PROFILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(data_dir, name)
    site = Site(data_dir)
    if not Folder(spark, path).exists() and site.exists(spark):
        match name:
            case "telemetry_history":
                return open_archive(site.history).read(spark)
            case "alert_index":
                return open_alert_store(site.alert_store).read(spark)
            case "offset_commits":
                return AppendTable(site.offset_commits, TABLES[name]).read(spark)
            case "telemetry_topic":
                return site.topic(names.TELEMETRY_TOPIC).read(spark)
            case "alert_topic":
                topic_dfs = (
                    site.topic(topic).read(spark) for topic in names.ALERT_TOPICS
                )
                return reduce(DataFrame.unionByName, topic_dfs)
    return spark.read.schema(TABLES[name]).parquet(path)


def find_partitioned_archive(spark: SparkSession, data_dir: str) -> str | None:
    """Return the path of the history table if it is partitioned by day, otherwise ``None``."""
    candidate_paths = table_path(data_dir, "telemetry_history"), Site(data_dir).history
    return next(
        (path for path in candidate_paths if open_archive(path).exists(spark)), None
    )


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table as a file stream."""
    return stream_folder(
        spark, table_path(data_dir, name), TABLES[name], max_files=None
    )


def open_poll_source(data_dir: str) -> PollTable:
    """Open the stored polls as a streaming source."""
    return PollTable(table_path(data_dir, "poll_messages"))


def open_telemetry_source(data_dir: str) -> FolderTopic:
    """Open the stored telemetry topic as a streaming source."""
    return FolderTopic(table_path(data_dir, "telemetry_topic"))


def open_alert_source(data_dir: str, topic: str | None = None) -> FolderTopic:
    """Open one stored alert topic, or all of them by default, as a streaming source."""
    return FolderTopic(table_path(data_dir, "alert_topic"), topic)
