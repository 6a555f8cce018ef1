"""Shared settings and helpers for starting and awaiting streaming jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hertzline.session import spread
from hertzline.sources.site import Site
from hertzline.sources.topics import EARLIEST, LATEST, Log, StartPosition

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, str], None]
"""Writes one micro-batch under the given commit ID, which is stable across retries."""


@dataclass(frozen=True)
class StreamSettings:
    """Settings that control how a streaming job reads its input.

    ``start`` applies only to the first run; later runs resume from ``checkpoint``. ``batch_size``
    limits the number of files or Kafka records per micro-batch; None uses the source's default
    limit. With ``until_caught_up``, the job processes all available data and then stops.

    The rule detector and the indexer commit their offsets as consumer group ``group`` (default: the
    job's own group name) to the ``commits`` table (default: a table in the checkpoint directory).
    """

    checkpoint: str
    start: StartPosition = LATEST
    batch_size: int | None = None
    interval_sec: int = 10
    until_caught_up: bool = False
    group: str | None = None
    commits: str | None = None

    @classmethod
    def backfill(
        cls, checkpoint: str, batch_size: int | None = None
    ) -> "StreamSettings":
        """Return settings that read from the earliest offset and stop once caught up."""
        return cls(checkpoint, EARLIEST, batch_size, until_caught_up=True)

    @classmethod
    def on_site(
        cls,
        site: Site,
        job_name: str,
        until_caught_up: bool,
        batch_size: int | None = None,
    ) -> "StreamSettings":
        """Return settings for one of a site's jobs, starting from the earliest offset."""
        settings = cls(
            site.checkpoint(job_name), EARLIEST, batch_size, commits=site.offset_commits
        )
        return replace(settings, until_caught_up=until_caught_up)

    @property
    def commits_path(self) -> str:
        """Path of the table that stores the job's committed offsets."""
        return self.commits or f"{self.checkpoint}/offset_commits"

    def read(self, spark: SparkSession, source: Log) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return source.stream(spark, self.checkpoint, self.start, self.batch_size)

    def spread(self, batch: DataFrame) -> DataFrame:
        """Repartition a backlog to use idle cores. Skip live batches to avoid extra small files."""
        return spread(batch) if self.until_caught_up else batch


def start_job(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a checkpointed query that passes each micro-batch to ``batch_writer``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce small cached results into few files. Only affects the cloned session.
        session = batch.sparkSession
        session.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        # The query ID is stored in the checkpoint. If the checkpoint is lost, batch IDs restart
        # under a new query ID, so new batches are not mistaken for ones already committed.
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        log.info("batch %d of %s", batch_id, settings.checkpoint)
        batch_writer(batch, f"{query_id}-{batch_id:010d}")

    stream_writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_batch
    )
    if settings.until_caught_up:
        stream_writer = stream_writer.trigger(availableNow=True)
    else:
        stream_writer = stream_writer.trigger(
            processingTime=f"{settings.interval_sec} seconds"
        )
    return stream_writer.start(checkpointLocation=settings.checkpoint)


def is_first_batch(commit_id: str) -> bool:
    """Return whether the commit ID belongs to the first micro-batch of a checkpoint."""
    return int(commit_id.rpartition("-")[2]) == 0


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
