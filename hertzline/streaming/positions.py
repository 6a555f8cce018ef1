"""Consumer offsets committed for external visibility. Jobs restart from their own checkpoints."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hertzline.operators.offsets import get_end_offsets, get_group_offsets
from hertzline.schemas import OFFSET_COMMIT_SCHEMA, create_local_df
from hertzline.sources.tables import AppendTable
from hertzline.streaming.runner import StreamSettings, is_first_batch

PartitionOffsets = dict[tuple[str, int], int]
"""The next offset to read, keyed by topic and partition."""


class ConsumerGroup:
    """Appends one ``OFFSET_COMMIT_SCHEMA`` row for each partition read by a micro-batch."""

    def __init__(self, stream: StreamSettings, default_group: str):
        self._group = stream.group or default_group
        self._table = AppendTable(stream.commits_path, OFFSET_COMMIT_SCHEMA)
        self._reached: PartitionOffsets | None = None

    def positions_after(self, batch: DataFrame, commit_id: str) -> PartitionOffsets:
        """Return the group's offsets after a batch. Redelivered records never rewind an offset."""
        if self._reached is None:
            committed_offsets = get_group_offsets(
                self._table.read(batch.sparkSession), self._group
            )
            self._reached = (
                {} if is_first_batch(commit_id) else _collect_offsets(committed_offsets)
            )
        end_offsets = _collect_offsets(get_end_offsets(batch))
        return {
            partition: max(end, self._reached.get(partition, end))
            for partition, end in end_offsets.items()
        }

    def commit(
        self, spark: SparkSession, offsets: PartitionOffsets, commit_id: str
    ) -> None:
        """Commit the offsets. Call this only after the batch's outputs have been written."""
        now = datetime.now(UTC)
        rows = [
            (self._group, *partition, offset, now)
            for partition, offset in offsets.items()
        ]
        if rows:
            self._table.append(
                create_local_df(spark, rows, OFFSET_COMMIT_SCHEMA).coalesce(1),
                commit_id,
            )
        self._reached |= offsets


def _collect_offsets(offsets: DataFrame) -> PartitionOffsets:
    return {(row.topic, row.partition_no): row.next_offset for row in offsets.collect()}
