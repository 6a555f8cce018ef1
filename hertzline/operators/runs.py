"""Gaps-and-islands operators: runs of rows with the same state, and gap-based sessionization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hertzline.functions.times import seconds_between, slot
from hertzline.operators.measures import Measures, merge_aggregates, row_aggregates
from hertzline.operators.sequences import (
    preceding_rows_window,
    repartition_by_chunk,
    cumulative_window,
    with_range_chunks,
)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: Column,
    measures: Measures,
    chunk: Column | None = None,
    max_gap: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Find the maximal runs of consecutive rows with the same state for each key.

    A gap greater than ``max_gap`` in the first ``order`` column also ends a run. The order columns
    must be non-null and unique in combination. ``chunk`` must be non-decreasing in that order; by
    default the rows are range-partitioned into chunks.

    Each run has the keys, ``state``, the measures and, per order column, ``first_*``, ``last_*``
    and ``next_*`` (from the row after the run). Only runs matching ``keep`` are returned.

    Runs are detected within chunks. Only a chunk's first and last run can cross a chunk boundary,
    so the task that merges them receives at most two rows per chunk.
    """
    keep = F.lit(True) if keep is None else keep
    position_col = order[0]

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        previous_end = F.lag(end_col).over(window)
        same_state = previous_end.isNotNull() & F.lag("state").over(window).eqNullSafe(
            F.col("state")
        )
        return (
            same_state
            if max_gap is None
            else same_state & (F.col(start_col) - previous_end <= max_gap)
        )

    def assign_run_id(start_flag_col: str, window: WindowSpec) -> Column:
        return F.count_if(start_flag_col).over(cumulative_window(window))

    if chunk is None:
        chunked_df = repartition_by_chunk(with_range_chunks(df, keys, order))
    else:
        chunked_df = df.withColumn("_chunk", chunk)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    labeled_df = (
        chunked_df.withColumn("state", state)
        .withColumns(
            {
                "_opens": ~continues_run(chunk_window, position_col, position_col),
                "_row": F.row_number().over(chunk_window),
                **{f"first_{name}": F.col(name) for name in order},
                **{f"last_{name}": F.col(name) for name in order},
                **{f"next_{name}": F.lead(name).over(chunk_window) for name in order},
            }
        )
        .withColumn("_piece", assign_run_id("_opens", chunk_window))
    )
    partial_runs_df = labeled_df.groupBy(*keys, "_chunk", "_piece", "state").agg(
        *_bounds(order, "_row"), *row_aggregates(measures)
    )

    starts_chunk = F.col("_piece") == 1
    at_boundary = starts_chunk | F.col(f"next_{position_col}").isNull()
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_chunk", "_piece")
    is_continuation = starts_chunk & continues_run(
        merge_window, f"first_{position_col}", f"last_{position_col}"
    )
    next_columns = {
        f"next_{name}": F.coalesce(
            f"next_{name}", F.lead(f"first_{name}").over(merge_window)
        )
        for name in order
    }
    return (
        partial_runs_df.filter(at_boundary | keep)
        .withColumn("_lane", F.when(~at_boundary, F.col("_chunk")))
        .withColumns({"_opens": ~is_continuation, **next_columns})
        .withColumn("_run", assign_run_id("_opens", merge_window))
        .groupBy(*keys, "_lane", "_run", "state")
        .agg(*_bounds(order, "_chunk"), *merge_aggregates(measures))
        .filter(keep)
        .drop("_lane", "_run")
    )


def _bounds(order: Sequence[str], rank_col: str) -> list[Column]:
    agg_funcs = {"first": F.min_by, "last": F.max_by, "next": F.max_by}
    return [
        agg_func(f"{bound}_{name}", rank_col).alias(f"{bound}_{name}")
        for name in order
        for bound, agg_func in agg_funcs.items()
    ]


def aggregate_slot_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_sec: int, *aggregates: Column
) -> DataFrame:
    """Aggregate rows into one span (``slot``, ``start_ts``, ``end_ts``) per key and time slot.

    Slots are ``gap_sec`` wide, so no gap within a slot can split a session. The output size per key
    is bounded by the time range covered, regardless of the input row count.
    """
    return df.groupBy(*keys, slot(time_col, gap_sec).alias("slot")).agg(
        F.min(time_col).alias("start_ts"), F.max(time_col).alias("end_ts"), *aggregates
    )


def with_session_start(
    spans_df: DataFrame, keys: Sequence[str], gap_sec: int
) -> DataFrame:
    """Sessionize spans with gaps of up to ``gap_sec``, adding the session start as ``spell_start``.

    Spans may overlap. Pass the output of ``aggregate_slot_spans``, not individual rows.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    gap = seconds_between(
        F.max("end_ts").over(preceding_rows_window(window)), "start_ts"
    )
    session_start = F.when(gap.isNull() | (gap > gap_sec), F.col("start_ts"))
    marked_df = spans_df.withColumn("spell_start", session_start)
    return marked_df.withColumn("spell_start", F.max("spell_start").over(window))
