"""Streaming job that deduplicates telemetry measurements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hertzline.functions.columns import all_not_null
from hertzline.operators.telemetry import decode_telemetry
from hertzline.schemas import LOG_ORDER_COLUMNS
from hertzline.session import cached
from hertzline.sources.topics import Log, Topic
from hertzline.streaming.runner import StreamSettings, start_job

_DEDUP_KEY = ("station", "event_ts")
_OFFSET_COLUMNS = ("partition_no", "offset_no")


def _get_first_offsets(records_df: DataFrame) -> DataFrame:
    """Return the partition and offset of the first record for each new deduplication key."""
    # Order by batch time first so that a late record cannot displace one already emitted.
    sort_key = F.struct(F.current_timestamp().alias("batch_time"), *LOG_ORDER_COLUMNS)
    return (
        records_df.filter(all_not_null(*_DEDUP_KEY))
        .withColumn("seniority", sort_key)
        .groupBy(*_DEDUP_KEY)
        .agg(
            F.min("seniority").alias("first"),
            F.max("seniority.batch_time").alias("last_seen"),
        )
        .filter(F.col("first.batch_time") == F.col("last_seen"))
        .select("first.partition_no", "first.offset_no", F.lit(True).alias("is_first"))
    )


def start_dedup(
    spark: SparkSession, telemetry: Log, output_topic: Topic, stream: StreamSettings
) -> StreamingQuery:
    """Start publishing the first record per station and event time, plus any missing either field.

    ``dropDuplicates`` would keep an arbitrary record within a micro-batch and shuffle all
    duplicates of a key to one task. Instead, the state tracks only the position of each key's first
    record, using partial aggregation to combine duplicates before the shuffle. Each micro-batch is
    the union of its records and these offset markers, and one record is emitted per marker.
    """

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        offset_window = Window.partitionBy(*_OFFSET_COLUMNS).orderBy(
            F.desc_nulls_last("is_first")
        )
        has_null_key = F.col("is_first").isNull() & ~all_not_null(*_DEDUP_KEY)
        is_first_delivery = F.row_number().over(offset_window) == 1
        should_emit = F.lag("is_first").over(offset_window) | (
            has_null_key & is_first_delivery
        )
        flagged_df = batch_df.withColumn("passes", should_emit)
        with cached(flagged_df.filter("passes")) as deduplicated_df:
            output_topic.publish(deduplicated_df, commit_id, in_order=True)

    records_df = decode_telemetry(
        stream.read(spark, telemetry).drop("topic"), *_DEDUP_KEY
    )
    combined_df = records_df.unionByName(
        _get_first_offsets(records_df), allowMissingColumns=True
    )
    return start_job(combined_df, write_batch, stream, output_mode="update")
