"""Skew-resistant window operations that avoid processing an entire key in a single task.

``Window.partitionBy("station")`` sorts all rows of the largest station on one core. These operators
split each key into chunks, process them in parallel, and keep results exact at chunk boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hertzline.functions.columns import all_not_null
from hertzline.functions.numbers import floor_div
from hertzline.functions.times import SECONDS_PER_MINUTE, slot
from hertzline.operators.joins import join_lookup
from hertzline.operators.measures import Measures, merge_aggregates, row_aggregates
from hertzline.session import materialize

_TIME_RESOLUTION = timedelta.resolution


def preceding_rows_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_range_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_chunks: int | None = None,
) -> DataFrame:
    """Add ``_chunk`` by range-partitioning the rows into balanced chunks, even for skewed data.

    This costs a sampling pass and an extra shuffle. ``num_chunks`` defaults to the number of
    shuffle partitions.
    """
    partitioned_df = df.repartitionByRange(
        *([num_chunks] if num_chunks else []), *keys, *order
    )
    return partitioned_df.withColumn("_chunk", F.spark_partition_id())


def repartition_by_chunk(
    chunked_df: DataFrame, num_chunks: int | None = None
) -> DataFrame:
    """Repartition by chunk ID for a window. Hash partitioning would distribute chunks unevenly."""
    return chunked_df.repartitionById(
        num_chunks or _get_shuffle_partitions(chunked_df), "_chunk"
    )


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``back`` preceding and ``ahead`` following rows.

    Timestamps must be unique per key. ``build_columns`` receives a time-ordered window. The first
    and last rows of each range chunk are replicated to neighboring chunks to complete that window.
    """
    chunked_df = materialize(with_range_chunks(df, keys, [time]), "ranges")
    padded_df = chunked_df.withColumn("_lent", F.lit(False))
    for num_rows, step, direction in ((back, 1, F.desc), (ahead, -1, F.asc)):
        if num_rows:
            # The row_number limit is applied before the shuffle, so only boundary rows are shuffled.
            chunk_window = Window.partitionBy("_chunk").orderBy(
                *map(direction, [*keys, time])
            )
            flagged_df = chunked_df.withColumn(
                "_lent", F.row_number().over(chunk_window) <= num_rows
            )
            target_chunks = F.sequence(
                F.col("_chunk") + step, F.col("_chunk") + step * num_rows
            )
            padded_df = padded_df.union(
                flagged_df.filter("_lent").withColumn(
                    "_chunk", F.explode(target_chunks)
                )
            )
    time_window = Window.partitionBy(*keys, "_chunk").orderBy(time)
    padded_df = repartition_by_chunk(padded_df).withColumns(
        dict(build_columns(time_window))
    )
    return padded_df.filter(~F.col("_lent")).drop("_chunk", "_lent")


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    chunk: Column | None = None,
    descending: bool = False,
    keep: Column | None = None,
    range_chunks: int | None = None,
) -> DataFrame:
    """Add the measures as running aggregates over all preceding rows of the same key.

    ``chunk`` must be non-decreasing in ``order``. By default the DataFrame is materialized once in
    range chunks. Only one summary row per chunk passes through a window over the entire key.

    Only rows matching ``keep`` are returned.
    """
    if chunk is None:
        chunked_df = materialize(
            with_range_chunks(df, keys, order, range_chunks), "ranges"
        )
    else:
        chunked_df = df.withColumn("_chunk", chunk)

    # Prepend the aggregate of earlier chunks as a carry-over row to avoid joining it to every row.
    direction = F.desc if descending else F.asc
    prior_chunks_window = preceding_rows_window(
        Window.partitionBy(*keys).orderBy(direction("_chunk"))
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(
        "_is_own", *map(direction, order)
    )
    row_cols = {"_is_own": F.lit(True)}
    carry_cols = {"_is_own": F.lit(False)}
    result_cols = {}
    for name, measure in measures.items():
        partial_col = f"_part_{name}"
        row_cols[partial_col], carry_cols[partial_col] = (
            measure.value,
            measure.aggregate(name).over(prior_chunks_window),
        )
        running_agg = measure.aggregate(partial_col).over(
            preceding_rows_window(chunk_window)
        )
        result_cols[name] = measure.merge(running_agg, F.lit(None))

    summaries_df = chunked_df.groupBy(*keys, "_chunk").agg(*row_aggregates(measures))
    combined_df = chunked_df.withColumns(row_cols).unionByName(
        summaries_df.withColumns(carry_cols).drop(*measures), allowMissingColumns=True
    )
    combined_df = (
        repartition_by_chunk(combined_df, range_chunks)
        if chunk is None
        else combined_df
    )
    output_filter = F.col("_is_own") if keep is None else F.col("_is_own") & keep
    return (
        combined_df.withColumns(result_cols)
        .filter(output_filter)
        .drop("_chunk", *row_cols)
    )


def prefilter_nearby_events(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Prefilter events before sorting, keeping a superset of those within ``tolerance`` of a probe."""
    slot_sec = max(SECONDS_PER_MINUTE, math.ceil(tolerance.total_seconds()))
    nearby_slots = F.sequence(
        *(slot(F.col(time) + offset, slot_sec) for offset in (-tolerance, tolerance))
    )
    probe_slots_df = probes.select(
        *keys, F.explode(nearby_slots).alias("_slot")
    ).distinct()
    slotted_events_df = events.withColumn("_slot", slot(time, slot_sec))
    return join_lookup(
        slotted_events_df, probe_slots_df, [*keys, "_slot"], "left_semi"
    ).drop("_slot")


def aggregate_over_range(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    since: timedelta,
    until: timedelta,
    measures: Measures,
) -> DataFrame:
    """For each distinct probe key and timestamp, aggregate that key's events over a time range.

    The range is ``time + since`` to ``time + until``, inclusive.
    """
    return aggregate_over_ranges(
        probes, keys, time, [RangeSpec(events, measures, since, until)]
    )


class RangeSpec(NamedTuple):
    """Measures over events from ``since`` to ``until`` after a probe; ``until=None`` is unbounded."""

    events: DataFrame
    measures: Measures
    since: timedelta
    until: timedelta | None = None


def aggregate_over_ranges(
    probes: DataFrame, keys: Sequence[str], time: str, ranges: Sequence[RangeSpec]
) -> DataFrame:
    """Like ``aggregate_over_range``, but for multiple ranges with a single sort.

    Unlike a range join, this never pairs probes with events. Time is split into blocks as long as
    the range, so each range is the suffix of one block plus the prefix of the next, and both are
    running aggregates. An unbounded range is the suffix of a single block.
    """
    has_key_and_time = all_not_null(*keys, time)
    probe_times_df = probes.filter(has_key_and_time).select(*keys, time).distinct()
    range_dfs, measures = [], {}
    for range_id, (events, range_measures, since, until) in enumerate(ranges):
        grouped_events = events.filter(has_key_and_time).groupBy(
            *keys, F.unix_micros(time).alias("_at")
        )
        bounds_df = probe_times_df.withColumn(
            "_at", F.unix_micros(time) + since // _TIME_RESOLUTION
        )
        points_df = bounds_df.unionByName(
            grouped_events.agg(*row_aggregates(range_measures)),
            allowMissingColumns=True,
        )
        block_micros = (
            None if until is None else (until - since) // _TIME_RESOLUTION + 1
        )
        range_dfs.append(
            _assign_time_blocks(
                points_df, F.col(time).isNotNull(), block_micros, range_id
            ).drop("_at")
        )
        measures |= {
            name: measure._replace(value=F.col(name))
            for name, measure in range_measures.items()
        }

    partial_aggs_df = with_preceding(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), range_dfs),
        keys=[*keys, "_range", "_block", "_is_head"],
        order=["_place"],
        measures=measures,
        keep=F.col(time).isNotNull(),
        # Each range adds its own rows, so scale the partition count with the number of ranges.
        range_chunks=(
            len(ranges) * _get_shuffle_partitions(probes) if len(ranges) > 1 else None
        ),
    )
    return partial_aggs_df.groupBy(*keys, time).agg(*merge_aggregates(measures))


def _assign_time_blocks(
    points_df: DataFrame, is_boundary: Column, block_micros: int | None, range_id: int
) -> DataFrame:
    """Assign each point to a block suffix (in reverse time order) and, if bounded, a block prefix.

    A prefix boundary lies just past the end of its range. On equal timestamps, an event therefore
    sorts before the boundary in a suffix and after it in a prefix.
    """
    is_prefix = F.col("_is_head")
    boundary_flag = is_boundary.cast("long")
    point_micros = F.col("_at") + boundary_flag * is_prefix * (block_micros or 0)
    return points_df.withColumn(
        "_is_head", F.explode(F.lit([0, 1] if block_micros else [0]))
    ).withColumns(
        {
            "_range": F.lit(range_id),
            "_block": (
                floor_div(point_micros, block_micros) if block_micros else F.lit(0)
            ),
            "_place": (2 * is_prefix - 1) * (2 * point_micros - boundary_flag),
        }
    )
