"""Lateness metrics for out-of-order telemetry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.functions.numbers import floor_div
from hertzline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
    slot,
)
from hertzline.operators.joins import join_lookup
from hertzline.operators.measures import max_measure
from hertzline.operators.sequences import with_preceding
from hertzline.operators.telemetry import decode_telemetry
from hertzline.session import materialize

DELAYS_SEC = (
    10,
    SECONDS_PER_MINUTE,
    10 * SECONDS_PER_MINUTE,
    SECONDS_PER_HOUR,
    2 * SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
    2 * SECONDS_PER_DAY,
)

_BATCH_KEYS = ["topic", "batch_no"]


def count_late_records(
    log: DataFrame, delays_sec: Sequence[int] = DELAYS_SEC, trigger_sec: int = 10
) -> DataFrame:
    """Count the records per source that a stream would treat as late under each watermark delay.

    The log is split into micro-batches by arrival time. A record is late if its event time is at
    least the delay behind the maximum event time (across sources, truncated to milliseconds) seen
    two or more triggers earlier. This is because Spark filters late records using the watermark
    from the start of the previous batch. A trigger without records runs an empty batch, so it
    counts like any other.
    """
    arrivals = materialize(
        decode_telemetry(log, "source", "event_ts")
        .filter(F.col("event_ts").isNotNull())
        .select(
            "topic",
            slot("appended_at", trigger_sec).alias("batch_no"),
            "source",
            "event_ts",
        ),
        "arrivals",
    )
    batches = arrivals.groupBy(*_BATCH_KEYS).agg(
        F.max("event_ts").alias("batch_newest")
    )
    shifted_batches = batches.withColumn("batch_no", F.col("batch_no") + 1)
    max_event_times = with_preceding(
        shifted_batches.unionByName(
            batches.select(*_BATCH_KEYS), allowMissingColumns=True
        ),
        keys=["topic"],
        order=["batch_no", "batch_newest"],
        measures={"newest_seen": max_measure("batch_newest")},
        chunk=floor_div("batch_no", max(1, SECONDS_PER_HOUR // trigger_sec)),
        keep=F.col("batch_newest").isNull(),
    )
    lateness_sec = seconds_between(
        "event_ts", F.timestamp_millis(F.unix_millis("newest_seen"))
    )

    def build_delay_stats(delay_sec: int) -> Column:
        late_count = F.count_if(lateness_sec >= delay_sec)
        return F.struct(
            F.lit(delay_sec).alias("delay_sec"),
            F.count("*").alias("records"),
            late_count.alias("late_records"),
            (late_count / F.count("*")).alias("late_share"),
        )

    return (
        join_lookup(arrivals, max_event_times, _BATCH_KEYS)
        .groupBy("source")
        .agg(F.array(*map(build_delay_stats, delays_sec)).alias("trials"))
        .select("source", F.inline("trials"))
    )
