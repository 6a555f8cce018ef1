"""Ingest job that parses polls and routes them to the telemetry, raw and dead-letter outputs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hertzline import names
from hertzline.functions import payloads
from hertzline.operators import polls
from hertzline.operators.telemetry import encode_telemetry_message
from hertzline.schemas import DEAD_LETTER_SCHEMA, POLL_READING_SCHEMA, RAW_RECORD_SCHEMA
from hertzline.session import cached, run_concurrently
from hertzline.settings import IngestSettings
from hertzline.sources.landing import PollSource
from hertzline.sources.site import Site
from hertzline.sources.tables import AppendTable
from hertzline.sources.topics import Topic
from hertzline.streaming.runner import StreamSettings, start_job


@dataclass(frozen=True)
class IngestOutput:
    """An ingest output, written to both a topic and a table."""

    topic: Topic
    table: AppendTable


@dataclass(frozen=True)
class IngestOutputs:
    """The telemetry, raw and dead-letter outputs of the ingest job."""

    telemetry: IngestOutput
    raw: IngestOutput
    dead_letters: IngestOutput

    @classmethod
    def at(cls, site: Site) -> "IngestOutputs":
        """Build a site's outputs with the default topic and table names."""

        def build_output(topic: str, table: str, schema: StructType) -> IngestOutput:
            return IngestOutput(
                site.topic(topic), AppendTable(site.table(table), schema)
            )

        return cls(
            build_output(names.TELEMETRY_TOPIC, "telemetry", POLL_READING_SCHEMA),
            build_output(names.RAW_TOPIC, "raw", RAW_RECORD_SCHEMA),
            build_output(names.DEAD_LETTER_TOPIC, "dead_letters", DEAD_LETTER_SCHEMA),
        )


def _build_messages(df: DataFrame, timestamp_col: str, payload: Column) -> DataFrame:
    return df.select(
        F.lit(0).alias("partition_no"),
        F.col("poll_id").alias("offset_no"),
        F.col(timestamp_col).alias("appended_at"),
        payload.alias("payload"),
    )


def start_ingest(
    spark: SparkSession,
    source: PollSource,
    outputs: IngestOutputs,
    stream: StreamSettings,
    settings: IngestSettings = IngestSettings(),
) -> StreamingQuery:
    """Start ingesting. Valid polls go to telemetry and raw; failed polls go only to the DLQ."""

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        with cached(polls.parse_polls(stream.spread(batch)), now=True) as parsed:
            row_payload = payloads.encode("*")
            readings = polls.extract_poll_readings(parsed, settings)
            writes = []
            for output, df, timestamp_col, payload in (
                (outputs.telemetry, readings, "polled_at", encode_telemetry_message()),
                (
                    outputs.raw,
                    polls.build_raw_records(parsed),
                    "ingest_ts",
                    row_payload,
                ),
                (
                    outputs.dead_letters,
                    polls.dead_letters(parsed),
                    "ingest_ts",
                    row_payload,
                ),
            ):
                messages = _build_messages(df, timestamp_col, payload)
                in_order = output is outputs.telemetry
                writes.append(
                    partial(output.topic.publish, messages, commit_id, in_order)
                )
                writes.append(partial(output.table.append, df, commit_id))
            run_concurrently(batch.sparkSession, writes)

    return start_job(source.stream(spark, stream.batch_size), write_batch, stream)
