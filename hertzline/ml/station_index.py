"""Ordinal encoding of station names as a model feature.

Uses a lookup table because ``StringIndexer`` would collect all names on the driver and require one
bin per station in the forest. The forest treats the index as a rank: frequent stations come first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline.operators.joins import join_lookup
from hertzline.schemas import LONG, STRING, build_schema
from hertzline.session import materialize

SCHEMA = build_schema(station=STRING, station_idx=LONG, training_rows=LONG)

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 40


def _sizes() -> list[Column]:
    """Return aggregates for the station count, training row count and estimated index size in bytes."""
    per_station = (
        F.lit(1),
        F.col("training_rows"),
        F.octet_length("station") + _BYTES_PER_ROW,
    )
    return [F.coalesce(F.sum(size), F.lit(0)) for size in per_station]


@dataclass(frozen=True)
class StationIndex:
    """Zero-based station index, ordered by descending training row count and then by name."""

    table: DataFrame
    stations: int
    rows: int
    size_bytes: int

    @classmethod
    def fit(cls, df: DataFrame) -> "StationIndex":
        """Assign consecutive indices to the stations in ``df``.

        Stations are range-partitioned, and each partition is offset by the number of stations before it.
        """
        sorted_stations = (
            df.groupBy("station")
            .agg(F.count("*").alias("training_rows"))
            .orderBy(F.desc("training_rows"), "station")
            .withColumns(
                {"range": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
            )
        )
        ranked = materialize(sorted_stations, "stations")
        partition_stats = ranked.groupBy("range").agg(F.min("id"), *_sizes()).collect()
        offsets = {0: 0}
        total_stations = 0
        total_rows = 0
        size_bytes = 0
        for (
            partition_id,
            first_id,
            partition_stations,
            partition_rows,
            partition_bytes,
        ) in sorted(partition_stats):
            offsets[partition_id] = total_stations - first_id
            total_stations += partition_stations
            total_rows += partition_rows
            size_bytes += partition_bytes
        offset = F.map_from_arrays(F.lit(list(offsets)), F.lit(list(offsets.values())))[
            F.col("range")
        ]
        table = ranked.withColumn("station_idx", F.col("id") + offset).select(
            *SCHEMA.names
        )
        return cls(table, total_stations, total_rows, size_bytes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StationIndex":
        """Load a saved index from Parquet."""
        table = spark.read.schema(SCHEMA).parquet(path)
        return cls(table, *table.agg(*_sizes()).first())

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory."""
        self.table.write.parquet(path)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``station_idx``. Unseen and null stations share the first unused index."""
        lookup = self.table.select("station", "station_idx")
        if self.size_bytes <= MAX_BROADCAST_BYTES:
            lookup = F.broadcast(lookup)
        return join_lookup(df, lookup, ["station"]).fillna(
            {"station_idx": self.stations}
        )

    def usage(self, records: DataFrame) -> DataFrame:
        """Return training and stream row counts for every station in the index or in ``records``."""
        counts = (
            records.groupBy("station")
            .agg(F.count("*").alias("stream_records"))
            .unionByName(self.table, allowMissingColumns=True)
        )
        defaults = {
            "station_idx": self.stations,
            "training_rows": 0,
            "stream_records": 0,
        }
        merged = counts.groupBy("station").agg(
            *(F.max(name).alias(name) for name in defaults)
        )
        return merged.fillna(defaults)
