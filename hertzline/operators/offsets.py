"""Offset tracking for a message log: offset gaps, unread records and consumer lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hertzline.functions.columns import all_not_null
from hertzline.functions.numbers import floor_div
from hertzline.functions.times import SECONDS_PER_MINUTE, slot
from hertzline.operators.joins import join_lookup
from hertzline.operators.measures import max_measure
from hertzline.operators.runs import find_runs
from hertzline.operators.sequences import with_preceding
from hertzline.schemas import LOG_POSITION_KEYS
from hertzline.session import materialize

PARTITION_KEYS = ["topic", "partition_no"]

# A log has few partitions, so ordered operations are parallelized over chunks of this many offsets.
OFFSETS_PER_CHUNK = 32_768


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds the offset."""
    latest = F.max(F.struct("committed_at", "next_offset"))
    columns = (latest[name].alias(name) for name in ("next_offset", "committed_at"))
    return commits.groupBy("group_id", *PARTITION_KEYS).agg(*columns)


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the committed offset per consumer group and partition."""
    return get_latest_commits(commits).drop("committed_at")


def get_group_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return one consumer group's offset for each partition in which it has committed."""
    return get_committed_offsets(commits.filter(F.col("group_id") == group_id)).drop(
        "group_id"
    )


def get_end_offsets(log: DataFrame) -> DataFrame:
    """Return each partition's end offset, which will be assigned to its next record."""
    return log.groupBy(*PARTITION_KEYS).agg(
        (F.max("offset_no") + 1).alias("next_offset")
    )


def resolve_start_offsets(log: DataFrame, explicit_offsets: DataFrame) -> DataFrame:
    """Return ``explicit_offsets``, defaulting to the end offset for partitions they omit."""
    return (
        get_end_offsets(log)
        .join(explicit_offsets, PARTITION_KEYS, "left_anti")
        .unionByName(explicit_offsets)
    )


def filter_unread_records(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep each partition's records at or after its start offset, or all of them if it has none."""
    start_offset = F.col("next_offset")
    return (
        log.join(start_offsets, PARTITION_KEYS, "left")
        .filter(start_offset.isNull() | (F.col("offset_no") >= start_offset))
        .select(*log.columns)
    )


def _deduplicate_records(log: DataFrame) -> DataFrame:
    valid_records = log.filter(all_not_null(*LOG_POSITION_KEYS))
    return valid_records.groupBy(*LOG_POSITION_KEYS).agg(
        F.min("appended_at").alias("appended_at")
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Find the missing offset ranges between the records of each partition."""
    contiguous_runs = find_runs(
        _deduplicate_records(log),
        keys=PARTITION_KEYS,
        order=["offset_no", "appended_at"],
        chunk=floor_div("offset_no", OFFSETS_PER_CHUNK),
        state=F.lit(True),
        measures={},
        max_gap=F.lit(1),
        keep=F.col("next_offset_no").isNotNull(),
    )
    last_offset = F.col("last_offset_no")
    next_offset = F.col("next_offset_no")
    return contiguous_runs.select(
        *PARTITION_KEYS,
        (last_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - last_offset - 1).alias("missing"),
        F.col("last_appended_at").alias("before_at"),
        F.col("next_appended_at").alias("after_at"),
    )


def compute_backlog(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the pending count and oldest pending time per group and partition of its topics.

    The log is scanned once for all consumer groups. It is pre-aggregated into offset ranges that
    are also split at every committed offset, so each range is either fully consumed or fully
    pending for a given group.
    """
    committed_offsets = materialize(get_committed_offsets(commits), "positions")
    chunk_keys = [*PARTITION_KEYS, "chunk"]
    offset = F.col("offset_no")
    boundaries = (
        committed_offsets.withColumn(
            "chunk", floor_div("next_offset", OFFSETS_PER_CHUNK)
        )
        .groupBy(*chunk_keys)
        .agg(F.collect_set("next_offset").alias("cuts"))
    )
    records = _deduplicate_records(log).withColumn(
        "chunk", floor_div(offset, OFFSETS_PER_CHUNK)
    )
    offset_ranges = (
        join_lookup(records, boundaries, chunk_keys)
        .groupBy(
            *chunk_keys,
            F.array_max(F.filter("cuts", lambda boundary: boundary <= offset)).alias(
                "cut"
            ),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("oldest"),
            F.max(offset).alias("last_offset"),
        )
    )
    offsets_by_partition = F.map_from_entries(
        F.collect_list(F.struct("partition_no", "next_offset"))
    )
    consumer_groups = committed_offsets.groupBy("group_id", "topic").agg(
        offsets_by_partition.alias("positions")
    )
    is_pending = F.col("last_offset") >= F.col("next_offset")
    return (
        join_lookup(offset_ranges, consumer_groups, ["topic"], "inner")
        .withColumn("next_offset", F.try_element_at("positions", "partition_no"))
        .groupBy("group_id", *PARTITION_KEYS, "next_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum(F.when(is_pending, F.col("records")).otherwise(0)).alias("pending"),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending_at"),
        )
    )


def compute_lag_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the partition's end offset and the consumer lag as of each distinct commit.

    Both are null for a commit that predates the partition's first record.
    """
    append_events = (
        log.groupBy(*PARTITION_KEYS, F.col("appended_at").alias("at"))
        .agg((F.max("offset_no") + 1).alias("reached"))
        .withColumn("is_commit", F.lit(False))
    )
    commit_events = commits.distinct().withColumns(
        {"at": F.col("committed_at"), "is_commit": F.lit(True)}
    )
    timeline = with_preceding(
        append_events.unionByName(commit_events, allowMissingColumns=True),
        keys=PARTITION_KEYS,
        order=["at", "is_commit"],
        measures={"end_offset": max_measure("reached")},
        chunk=slot("at", SECONDS_PER_MINUTE),
        keep=F.col("is_commit"),
    )
    consumer_lag = F.col("end_offset") - F.least("end_offset", "next_offset")
    return timeline.select(
        *commits.columns, "end_offset", consumer_lag.alias("lag_offsets")
    )
