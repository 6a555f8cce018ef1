"""Spark session setup and shared scratch storage for jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hertzline.sources.folders import Folder

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Prevents ``spread`` from splitting a small input into thousands of files on a large cluster.
MAX_TASKS_PER_SPLIT = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(name: str = "hertzline") -> SparkSession:
    """Build a session for the CLI. Master, memory and parallelism come from spark-submit."""
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hertzline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/hertzline/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it survives executor loss."""
    return _written(df, new_scratch_path(df.sparkSession, name))


def checkpoint_preserving_order(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


@contextmanager
def temporary_tables(
    spark: SparkSession, name: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` that limits disk usage in multi-step jobs.

    A table's shuffle files are deleted as soon as it is written, rather than at a later
    garbage collection. The tables are deleted when the context exits.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with (Folder(spark, get_shared_dir(spark)) / "hertzline").temporary(
            name
        ) as temp_dir:
            yield lambda df: _written(df, (temp_dir / uuid.uuid4().hex).path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate a DataFrame by writing it to the noop sink."""
    df.write.format("noop").mode("append").save()


@contextmanager
def cached(df: DataFrame, now: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed.

    Set ``now`` to populate the cache eagerly if several actions will read it concurrently.
    """
    df.persist()
    try:
        if now:
            force_evaluation(df.select())
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits to use idle cores. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if 0 < 2 * num_partitions <= parallelism:
        return df.repartition(min(parallelism, MAX_TASKS_PER_SPLIT * num_partitions))
    return df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 6
) -> list[Result]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
