"""Alert cooldown: send a key's first alert, then suppress alerts until the cooldown has expired.

Each decision depends on the previous one, so no window function can express this, and a key that
alerts continuously has no natural split point. Its distinct alert times are therefore range
partitioned and split into *chunks* of at most one hour and at most ``CHUNK_TIMES`` timestamps:

1. In parallel, each chunk computes its timer transitions: the last alert it would send for every
   possible expiry of its incoming timer. Most expiry times lead to the same few results.
2. A sequential pass over the transitions, one row per chunk, resolves each chunk's incoming timer.
3. In parallel again, each chunk applies the cooldown starting from that timer.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hertzline.functions.numbers import floor_div
from hertzline.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    seconds_between,
)
from hertzline.operators.joins import join_lookup
from hertzline.schemas import LONG, build_schema
from hertzline.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_TIMES = 100_000

_HOUR_MICROS = SECONDS_PER_HOUR * MICROS_PER_SECOND
_ALWAYS_READY = -(2**62)
_OUTCOMES = "array<struct<ready_by: long, ready_again: long>>"
_SHARES = "array<struct<sent_at: long, raised: long, last_raised: long>>"


class _FlattenedChunks:
    """The sorted alert times of a batch of chunks, flattened into NumPy arrays."""

    def __init__(self, times: pa.ListArray, cooldowns: pa.Array):
        sizes = times.value_lengths().to_numpy()
        self.end = sizes.cumsum()
        self.start = self.end - sizes
        self.chunk = np.repeat(np.arange(len(sizes)), sizes)
        self.at = times.flatten().to_numpy()
        self.ready_after = self.at + cooldowns.to_numpy()[self.chunk]
        self._ranks = self._rank(self.chunk, self.at)

    def _rank(self, chunk: np.ndarray, time: np.ndarray) -> np.ndarray:
        offset_micros = np.clip(time - self.at[self.start[chunk]], 0, _HOUR_MICROS)
        return chunk * (_HOUR_MICROS + 1) + offset_micros

    def first_from(self, chunk: np.ndarray, time: np.ndarray) -> np.ndarray:
        """Return the index of each chunk's first alert at or after ``time``, or its end if none."""
        return self._ranks.searchsorted(self._rank(chunk, time))

    def per_chunk(self, indices: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
        """Group the field values of the alerts at ``indices`` into a list of structs per chunk."""
        offsets = indices.searchsorted(np.append(0, self.end))
        values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(offsets, values)


def _compute_timer_transitions(times: pa.Array, cooldowns: pa.Array) -> pa.Array:
    """Per chunk, map an incoming timer expiring by ``ready_by`` to its new ``ready_again`` time."""
    alerts = _FlattenedChunks(times, cooldowns)
    alert_idx = np.arange(len(alerts.at))
    next_idx = alerts.first_from(alerts.chunk, alerts.ready_after)
    last_sent_idx = np.where(next_idx < alerts.end[alerts.chunk], next_idx, alert_idx)
    while not np.array_equal(last_sent_idx, jump_idx := last_sent_idx[last_sent_idx]):
        last_sent_idx = jump_idx
    # An incoming timer was set before the chunk's first alert, so it cannot suppress more alerts
    # than a timer set by that alert would.
    entry_idx = np.flatnonzero(alert_idx <= next_idx[alerts.start][alerts.chunk])
    entry_idx = entry_idx[np.diff(last_sent_idx[entry_idx], append=-1) != 0]
    ready_again = alerts.ready_after[last_sent_idx[entry_idx]]
    return alerts.per_chunk(
        entry_idx, ready_by=alerts.at[entry_idx], ready_again=ready_again
    )


def _propagate_timers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each key's transitions in time order and emit the incoming timer of every chunk."""
    expiry = _ALWAYS_READY
    for batch in batches:
        ready_by, ready_again = (
            field.to_numpy() for field in batch["outcomes"].flatten().flatten()
        )
        ends = batch["outcomes"].value_lengths().to_numpy().cumsum().tolist()
        timers = []
        for is_first_chunk, start, end in zip(
            batch["opens_key"].to_pylist(), [0, *ends], ends
        ):
            if is_first_chunk:
                expiry = _ALWAYS_READY
            timers.append(expiry)
            transition_idx = start + ready_by[start:end].searchsorted(expiry)
            if transition_idx < end:
                expiry = ready_again[transition_idx]
        yield batch.select(["key", "start"]).append_column(
            "ready", pa.array(timers, pa.int64())
        )


def _assign_alerts_to_sends(
    times: pa.Array, counts: pa.Array, cooldowns: pa.Array, timers: pa.Array
) -> pa.Array:
    """Aggregate each chunk's alerts by the sent alert whose cooldown period contains them."""
    alerts = _FlattenedChunks(times, cooldowns)
    is_sent = np.zeros(len(alerts.at), dtype=bool)
    chunk = np.arange(len(times))
    expiry = timers.to_numpy()
    while len(chunk):
        first_idx = alerts.first_from(chunk, expiry)
        sent_idx = first_idx[first_idx < alerts.end[chunk]]
        is_sent[sent_idx] = True
        chunk = alerts.chunk[sent_idx]
        expiry = alerts.ready_after[sent_idx]

    group_starts = np.union1d(alerts.start, np.flatnonzero(is_sent))
    previous_sent_at = (timers.to_numpy() - cooldowns.to_numpy())[
        alerts.chunk[group_starts]
    ]
    return alerts.per_chunk(
        group_starts,
        sent_at=np.where(
            is_sent[group_starts], alerts.at[group_starts], previous_sent_at
        ),
        raised=np.add.reduceat(counts.flatten().to_numpy(), group_starts),
        last_raised=np.maximum.reduceat(alerts.at, group_starts),
    )


def _build_time_chunks(
    raised: DataFrame, key: Column, keys: Sequence[str], time: str
) -> DataFrame:
    """Return one row per chunk: ``key``, ``start`` and sorted ``instants`` with alert counts."""
    return (
        raised.groupBy(*keys, F.unix_micros(time).alias("at"))
        .count()
        .orderBy(*keys, "at")
        .withColumn("hour", floor_div("at", _HOUR_MICROS))
        .withColumn("part", F.floor(F.monotonically_increasing_id() / CHUNK_TIMES))
        .groupBy(*keys, "hour", "part")
        .agg(F.sort_array(F.collect_list(F.struct("at", "count"))).alias("instants"))
        .select(key.alias("key"), F.get("instants", 0)["at"].alias("start"), "instants")
    )


def compute_send_times(
    raised: DataFrame, keys: Sequence[str], time: str, cooldown_sec: Column
) -> DataFrame:
    """Compute the timestamps at which each key sends an alert.

    Returns the keys, ``time``, ``raised`` (the alert count from that send until the next) and
    ``last_raised_ts`` (the latest of those alerts). The cooldown may depend on the key columns.
    """
    cooldown = F.greatest(cooldown_sec.cast("long") * MICROS_PER_SECOND, F.lit(1))
    chunks = _build_time_chunks(
        raised, F.struct(*keys, cooldown.alias("cooldown")), keys, time
    )
    chunks = materialize(chunks, "alert-times")

    transitions = F.arrow_udf(_compute_timer_transitions, _OUTCOMES)(
        "instants.at", "key.cooldown"
    )
    is_first_chunk = (
        F.row_number().over(Window.partitionBy("key").orderBy("start")) == 1
    )
    timer_schema = build_schema(
        key=chunks.schema["key"].dataType, start=LONG, ready=LONG
    )
    active_timers = (
        chunks.select("key", "start", transitions.alias("outcomes"))
        .withColumn("opens_key", is_first_chunk)
        .sortWithinPartitions("key", "start")
        .mapInArrow(_propagate_timers, timer_schema)
        .filter(F.col("ready") > F.col("start"))
    )

    expiry = F.coalesce("ready", F.lit(_ALWAYS_READY))
    send_groups = F.arrow_udf(_assign_alerts_to_sends, _SHARES)(
        "instants.at", "instants.count", "key.cooldown", expiry
    )
    return (
        chunks.join(active_timers, ["key", "start"], "left")
        .select("key.*", F.inline_outer(send_groups))
        .groupBy(*keys, F.timestamp_micros("sent_at").alias(time))
        .agg(
            F.sum("raised").alias("raised"),
            F.timestamp_micros(F.max("last_raised")).alias("last_raised_ts"),
        )
    )


def apply_cooldown(
    raised: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreakers: Sequence[str],
    cooldown_sec: int,
    last_sent: DataFrame | None = None,
) -> DataFrame:
    """Drop the alerts suppressed by the cooldown, ordering simultaneous ones by ``tiebreakers``.

    ``last_sent`` (the keys and ``time``) carries over timer state from earlier alerts. ``raised``
    is read more than once, so it should be cached or materialized. Its keys must not be null.
    """
    if cooldown_sec <= 0:
        return raised
    eligible = raised
    if last_sent is not None:
        elapsed_sec = seconds_between("_last_sent", time)
        eligible = join_lookup(
            raised, last_sent.withColumnRenamed(time, "_last_sent"), keys
        )
        eligible = eligible.filter(elapsed_sec.isNull() | (elapsed_sec >= cooldown_sec))

    def get_first_per_group(alerts: DataFrame, *group_keys: str) -> DataFrame:
        values = F.struct(*(name for name in raised.columns if name not in group_keys))
        first_alert = F.min_by(values, F.struct(time, *tiebreakers))
        return (
            alerts.groupBy(*group_keys)
            .agg(first_alert.alias("alert"))
            .select(*group_keys, "alert.*")
        )

    # Fast path: a live micro-batch is shorter than the cooldown, so each key sends at most once.
    [span_sec] = raised.agg(seconds_between(F.min(time), F.max(time))).first()
    if span_sec is None or span_sec < cooldown_sec:
        return get_first_per_group(eligible, *keys)
    send_times = compute_send_times(eligible, keys, time, F.lit(cooldown_sec)).select(
        *keys, time
    )
    return get_first_per_group(raised, *keys, time).join(
        send_times, [*keys, time], "left_semi"
    )
