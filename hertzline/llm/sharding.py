"""Size-balanced sharding using a minimax contiguous partition of ordered groups.

Groups are sorted by hash, and each shard is a contiguous range of whole groups. Binary search finds
the smallest capacity at which a greedy pass fits all groups into the requested number of shards.
Cumulative group sizes stay in Spark; the driver collects only those near the split points.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.llm import frames
from hertzline.operators.measures import row_count, total
from hertzline.operators.sequences import with_preceding
from hertzline.session import temporary_tables

ROW_OVERHEAD_BYTES = 16
BOUNDARIES_PER_READ = 40_000
_MIN_BOUNDARIES_PER_CUT = 16


def stored_bytes(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus the per-row overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | str = "text",
    size: Column | None = None,
    boundaries_per_read: int = BOUNDARIES_PER_READ,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, minimizing the size of the largest shard.

    Rows with the same ``group`` key, including null, go to the same shard. An oversized group gets
    a dedicated shard, and the remaining shards are balanced among themselves. A shard is empty only
    if there are fewer groups than shards. Sizes default to ``stored_bytes``; a size that is null or
    below 1 is treated as 1.

    ``slot`` is the zero-based position within a shard, ordered by a hash of group and ``doc_id``.
    Duplicate rows get consecutive slots, and a null id is treated like any other id.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    rows = frames.with_row_struct(
        docs,
        ["size", "shard", "slot"],
        group=F.xxhash64(group),
        size=F.greatest(stored_bytes() if size is None else size, F.lit(1)).cast(
            "long"
        ),
        draw=F.xxhash64(group, "doc_id"),
    )
    with temporary_tables(spark, "sharding") as materialize:
        groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
        running_totals = {"number": row_count(), "start": total("size")}
        boundaries = _GroupBoundaries(
            materialize(with_preceding(groups, [], ["group"], running_totals))
        )
        first_groups = boundaries.partition(n_shards, boundaries_per_read)

    shard = frames.count_at_most(
        frames.long_array(first_groups), F.col("group"), n_shards
    )
    sharded = frames.with_hash_chunks(
        rows.withColumn("shard", shard), frames.chunk_count(spark)
    )
    numbered = frames.with_prefix_sum(sharded, "shard", F.lit(1))
    return numbered.select("row.*", "size", "shard", F.col("before").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted by slot."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


class _GroupBoundaries:
    """The group boundaries (cumulative sizes) collected to the driver so far.

    Between two known boundaries that are not adjacent, the greedy pass may split at any byte. This
    relaxation can only underestimate the required capacity. Once all split points for the smallest
    relaxed capacity fall on known boundaries, that capacity is also optimal for whole groups.
    """

    def __init__(self, groups: DataFrame):
        self._groups = groups
        self._count, self._total = groups.agg(F.count("*"), F.sum("size")).first()
        self._numbers, self._starts = [0, self._count], [0, self._total]

    def partition(self, n_shards: int, boundaries_per_read: int) -> list[int]:
        """Return the starting group hash of every shard except the first."""
        if not self._count:
            return []
        boundaries_per_cut = max(
            boundaries_per_read // n_shards, _MIN_BOUNDARIES_PER_CUT
        )
        while True:
            ends = self._greedy_ends(self._smallest_capacity(n_shards), n_shards)
            spans = [self._span(end) for end in ends]
            unresolved_spans = {
                span for span, end in zip(spans, ends) if self._starts[span] != end
            }
            if not unresolved_spans:
                break
            self._refine(unresolved_spans, boundaries_per_cut)
        splits = _split_to_shard_count(
            [0, *(self._numbers[span] for span in spans)], n_shards
        )
        return self._read(splits[1:-1])["group"].to_pylist()

    def _smallest_capacity(self, n_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            return self._greedy_ends(capacity, n_shards)[-1] == self._total

        return bisect_left(range(self._total), True, lo=1, key=is_feasible)

    def _greedy_ends(self, capacity: int, n_shards: int) -> list[int]:
        """Return shard end offsets from greedy packing, with at least one group per shard."""
        ends, offset = [], 0
        while offset < self._total and len(ends) < n_shards:
            limit = min(offset + capacity, self._total)
            span = self._span(limit)
            if (
                limit == self._total
                or self._numbers[span + 1] - self._numbers[span] > 1
            ):
                offset = limit
            else:
                offset = self._starts[span if self._starts[span] > offset else span + 1]
            ends.append(offset)
        return ends

    def _span(self, offset: int) -> int:
        return bisect_right(self._starts, offset) - 1

    def _refine(self, spans: Iterable[int], samples_per_span: int) -> None:
        """Sample boundaries in each span, with a margin because splits shift as they converge."""
        margin = samples_per_span // 4
        sample_points = [
            np.linspace(
                self._numbers[span] - margin,
                self._numbers[span + 1] + margin,
                samples_per_span,
            )
            for span in spans
        ]
        boundaries = self._read(np.concatenate(sample_points).round())
        self._numbers = np.union1d(self._numbers, boundaries["number"]).tolist()
        self._starts = np.union1d(self._starts, boundaries["start"]).tolist()

    def _read(self, group_numbers: Iterable[int]) -> pa.Table:
        table = pa.table({"number": np.unique(np.asarray(group_numbers, np.int64))})
        lookup_keys = F.broadcast(self._groups.sparkSession.createDataFrame(table))
        return (
            self._groups.join(lookup_keys, "number", "left_semi")
            .toArrow()
            .sort_by("number")
        )


def _split_to_shard_count(splits: list[int], n_shards: int) -> list[int]:
    """Halve the shards with the most groups to reach ``n_shards`` if possible. No shard grows."""
    while len(splits) <= min(n_shards, splits[-1]):
        largest_idx = int(np.argmax(np.diff(splits)))
        splits.insert(
            largest_idx + 1, (splits[largest_idx] + splits[largest_idx + 1]) // 2
        )
    return splits
