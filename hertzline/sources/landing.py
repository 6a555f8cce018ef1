"""Readers for landing-zone files written by pollers and the standalone collector."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline.operators.measures import row_count
from hertzline.operators.sequences import with_preceding
from hertzline.schemas import POLL_SCHEMA
from hertzline.sources.topics import file_stream_reader, stream_folder


@dataclass(frozen=True)
class PollTable:
    """Polls stored as Parquet with ``POLL_SCHEMA``."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available polls as a batch."""
        return spark.read.schema(POLL_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        """Stream polls as they arrive."""
        return stream_folder(spark, self.path, POLL_SCHEMA, max_files)


@dataclass(frozen=True)
class PollFiles:
    """Polls stored as one text file each, under ``<path>/<source>/<poller>/``.

    The poll time is the file's modification time and the ID is a hash of its relative path, so
    replays are deterministic. Spark skips empty files, so a poller that receives no data should
    write the failure marker.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available polls as a batch."""
        return self._as_polls(
            spark.read.text(self.path, wholetext=True, recursiveFileLookup=True)
        )

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        """Stream polls as they arrive."""
        return self._as_polls(
            file_stream_reader(spark, max_files).text(self.path, wholetext=True)
        )

    @staticmethod
    def _as_polls(files_df: DataFrame) -> DataFrame:
        path_parts = F.slice(F.split("_metadata.file_path", "/"), -3, 3)
        return files_df.select(
            F.shiftrightunsigned(F.xxhash64(path_parts), 1).alias("poll_id"),
            F.col("_metadata.file_modification_time").alias("polled_at"),
            F.get(path_parts, 1).alias("poller"),
            F.get(path_parts, 0).alias("source"),
            F.col("value").alias("message"),
        )


PollSource = PollTable | PollFiles


def read_collector_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files into rows matching ``COLLECTOR_LINE_SCHEMA``.

    Large files are read in splits, so each line number is the line's position within its split
    plus the line count of all preceding splits.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_preceding(
        lines_df,
        ["file_path"],
        ["place"],
        {"earlier": row_count()},
        chunk=F.col("file_block_start"),
    )
    return numbered_df.select(
        "file_name", (F.col("earlier") + 1).alias("line_no"), "line_text"
    )


def stream_collector_files(
    spark: SparkSession, path: str, max_files: int | None
) -> DataFrame:
    """Stream ``line_text`` rows from completed JSON Lines files as they arrive."""
    return (
        file_stream_reader(spark, max_files)
        .text(path)
        .withColumnRenamed("value", "line_text")
    )
