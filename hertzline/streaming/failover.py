"""Failover job that publishes telemetry from the standalone collector while ingest is down."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hertzline.operators.collector import extract_valid_readings
from hertzline.operators.joins import join_lookup
from hertzline.operators.telemetry import encode_telemetry_message, with_derived_columns
from hertzline.schemas import HISTORY_SCHEMA, create_empty_df
from hertzline.session import cached
from hertzline.settings import IngestSettings
from hertzline.sources.tables import SnapshotTable
from hertzline.sources.topics import Topic
from hertzline.streaming.runner import StreamSettings, start_job

COLLECTOR_SOURCE = "collector"


def start_failover(
    lines: DataFrame,
    telemetry: Topic,
    stream: StreamSettings,
    settings: IngestSettings = IngestSettings(),
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Start publishing a telemetry record for each reading in a stream of collector lines.

    Collector lines have no grid field. Each station is assigned its most frequent grid in
    ``history`` as of job start, falling back to ``settings.grid`` for unknown stations.
    """
    history = (
        create_empty_df(lines.sparkSession, HISTORY_SCHEMA)
        if history is None
        else history
    )
    station_grids = history.groupBy("station").agg(
        F.mode("grid", deterministic=True).alias("grid")
    )
    grid_lookup = SnapshotTable(f"{stream.checkpoint}/grids").replace(station_grids)
    readings = with_derived_columns(extract_valid_readings(lines), settings.nominal_hz)
    origin_columns = {
        "grid": F.coalesce("grid", F.lit(settings.grid)),
        "source": F.lit(COLLECTOR_SOURCE),
    }
    appended_at = F.coalesce("polled_at", "event_ts").alias("appended_at")

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        enriched = join_lookup(batch, grid_lookup, ["station"]).withColumns(
            origin_columns
        )
        with cached(
            enriched.select(appended_at, encode_telemetry_message().alias("payload"))
        ) as messages:
            telemetry.publish(messages, commit_id, in_order=True)

    return start_job(readings, write_batch, stream)
