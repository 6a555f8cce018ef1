"""Message topics backed by Kafka or a directory.

Both backends return ``LOG_RECORD_SCHEMA`` rows and accept messages with a ``payload`` column, so
any job can run on either. Micro-batches are always bounded: each backend has a default batch size.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hertzline.operators.offsets import resolve_start_offsets, filter_unread_records
from hertzline.schemas import (
    LOG_ORDER_COLUMNS,
    LOG_RECORD_SCHEMA,
    LONG,
    STRING,
    conform_to_schema,
    build_schema,
)
from hertzline.sources.folders import Folder
from hertzline.sources.tables import AppendTable, read_folder

EARLIEST = "earliest"
LATEST = "latest"
KAFKA_SCHEME = "kafka://"

FILES_PER_BATCH = 2_000
KAFKA_RECORDS_PER_BATCH = 10_000_000

StartPosition = str | DataFrame
"""Starting offsets for the first run: ``earliest``, ``latest``, or a DataFrame of (topic,
partition_no, next_offset). Unlisted partitions start at their latest offset."""

_PARTITION_BITS = 48
_POSITION_SCHEMA = build_schema(topic=STRING, partition_no=LONG, next_offset=LONG)
_SKIPPED_FILE_SCHEMA = build_schema(file=STRING)
_KEYED_RECORD_SCHEMA = StructType([*LOG_RECORD_SCHEMA, *build_schema(key=STRING)])


class Log(Protocol):
    """The input interface for streaming jobs."""

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition,
        batch_size: int | None,
    ) -> DataFrame:
        """Stream records without failing on missing offsets."""


class Topic(Log, Protocol):
    """A streaming source that also supports batch reads and publishing."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def publish(
        self, messages_df: DataFrame, commit_id: str, in_order: bool = False
    ) -> None:
        """Append the payloads as messages with a null key.

        With ``in_order``, consumers receive them in arrival order regardless of batch size.
        """


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Create a recursive file stream reader with a limit on files per micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", max_files or FILES_PER_BATCH)


def stream_folder(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None
) -> DataFrame:
    """Stream Parquet files from a directory, creating it if it does not exist."""
    Folder(spark, path).create()
    return file_stream_reader(spark, max_files).schema(schema).parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with exactly-once writes. Batch size is measured in files.

    Published messages inherit the partition and offset of their source record. These pairs are
    unique and stable across replays, but offsets need not be contiguous or increasing. Messages
    without offsets get one partition per commit. If ``name`` is not set, reads return every topic
    in the directory.
    """

    path: str
    name: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._own(AppendTable(self.path, LOG_RECORD_SCHEMA).read(spark))

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition,
        batch_size: int | None,
    ) -> DataFrame:
        start_dir = Folder(spark, checkpoint) / "start"
        if not start_dir.exists():
            staging_dir = Folder(spark, checkpoint).stage(
                partial(self._note_start, spark, start)
            )
            staging_dir.move_to(start_dir)

        df = stream_folder(spark, self.path, LOG_RECORD_SCHEMA, batch_size)
        if (skipped_dir := start_dir / "files").exists():
            skipped_df = read_folder(skipped_dir, _SKIPPED_FILE_SCHEMA)
            df = (
                df.select("*", _source_file_id())
                .join(skipped_df, "file", "left_anti")
                .drop("file")
            )
        if (offsets_dir := start_dir / "offsets").exists():
            df = filter_unread_records(df, read_folder(offsets_dir, _POSITION_SCHEMA))
        return self._own(df)

    def publish(
        self, messages_df: DataFrame, commit_id: str, in_order: bool = False
    ) -> None:
        if self.name is None:
            raise ValueError(f"the topic in {self.path} needs a name to be written to")
        if "offset_no" not in messages_df.columns:
            partition_no = F.shiftrightunsigned(
                F.xxhash64(F.lit(commit_id)), 64 - _PARTITION_BITS
            )
            offset_columns = {
                "partition_no": partition_no,
                "offset_no": F.monotonically_increasing_id(),
            }
            messages_df = messages_df.withColumns(offset_columns)
        df = messages_df.withColumn("topic", F.lit(self.name)).select(
            *LOG_RECORD_SCHEMA.names
        )
        AppendTable(self.path, _KEYED_RECORD_SCHEMA).append(
            df, commit_id, LOG_ORDER_COLUMNS if in_order else ()
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("topic") == self.name) if self.name else df

    def _note_start(self, spark: SparkSession, start: StartPosition, path: str) -> None:
        """Persist the initial start position so that restarts ignore their ``start`` argument."""
        if isinstance(start, DataFrame):
            offsets_df = conform_to_schema(
                resolve_start_offsets(self.read(spark), start), _POSITION_SCHEMA
            )
            offsets_df.write.parquet(f"{path}/offsets")
        elif start == LATEST:
            existing_df = read_folder(
                Folder(spark, self.path).create(), LOG_RECORD_SCHEMA
            )
            existing_df.select(_source_file_id()).distinct().write.parquet(
                f"{path}/files"
            )
        elif start == EARLIEST:
            Folder(spark, path).create()
        else:
            raise ValueError(f"unknown start position {start!r}")


def _source_file_id() -> Column:
    """Identify a record's file by commit and name; modification time only reflects staging."""
    return F.substring_index("_metadata.file_path", "/", -2).alias("file")


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``LOG_RECORD_SCHEMA``."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert payloads to key/value rows for Spark's Kafka sink."""
    key = F.lit(None).cast("string")
    return messages_df.select(key.alias("key"), F.col("payload").alias("value"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Batch size is measured in records.

    Requires the ``spark-sql-kafka-0-10`` package. ``partitions`` is only used when starting from
    explicit offsets, which must list every partition. ``client`` holds additional Kafka producer
    and consumer settings, such as ``acks``. The broker assigns arrival timestamps and preserves
    order within each partition, so ``in_order`` has no effect.
    """

    servers: str
    name: str
    partitions: int = 3
    client: Mapping[str, str] = field(default_factory=dict)

    def source_options(
        self, start: StartPosition, batch_size: int | None = None
    ) -> dict[str, str]:
        """Build the options for Spark's Kafka source."""
        return {
            "subscribe": self.name,
            "startingOffsets": (
                start if isinstance(start, str) else self._offsets_json(start)
            ),
            "failOnDataLoss": "false",
            # Topics have few partitions, so split a large backlog across more tasks.
            "maxRecordsPerPartition": "250000",
            "maxOffsetsPerTrigger": str(batch_size or KAFKA_RECORDS_PER_BATCH),
            **self._client_options(),
        }

    def sink_options(self) -> dict[str, str]:
        """Build the options for Spark's Kafka sink."""
        return {
            "topic": self.name,
            "kafka.compression.type": "lz4",
            **self._client_options(),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.load(format="kafka", **self.source_options(EARLIEST))
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition,
        batch_size: int | None,
    ) -> DataFrame:
        options = self.source_options(start, batch_size)
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def publish(
        self, messages_df: DataFrame, commit_id: str, in_order: bool = False
    ) -> None:
        to_kafka(messages_df).write.save(format="kafka", **self.sink_options())

    def _client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def _offsets_json(self, offsets_df: DataFrame) -> str:
        latest_offset = -1
        offsets = dict.fromkeys(range(self.partitions), latest_offset)
        topic_offsets_df = offsets_df.filter(F.col("topic") == self.name).select(
            "partition_no", "next_offset"
        )
        offsets.update(map(tuple, topic_offsets_df.collect()))
        return json.dumps({self.name: offsets})


@dataclass(frozen=True)
class MergedTopics:
    """A union of multiple topics, read as a single stream."""

    topics: Sequence[Log]

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition,
        batch_size: int | None,
    ) -> DataFrame:
        streams = (
            topic.stream(spark, f"{checkpoint}/topic-{index}", start, batch_size)
            for index, topic in enumerate(self.topics)
        )
        return reduce(DataFrame.unionByName, streams)


def open_topic(location: str, default_name: str) -> Topic:
    """Open a topic from a ``kafka://host:port[/name]`` URL or a directory path.

    Kafka URLs accept settings as query parameters, e.g. ``?partitions=12&acks=1``.
    """
    if location.startswith(KAFKA_SCHEME):
        url = urlsplit(location)
        options = dict(parse_qsl(url.query))
        num_partitions = int(options.pop("partitions", KafkaTopic.partitions))
        return KafkaTopic(
            url.netloc, url.path.lstrip("/") or default_name, num_partitions, options
        )
    return FolderTopic(location, default_name)
