"""Helpers for running queries under repeated executor loss.

Local mode has no separate executor process to kill, so the loss is simulated: all shuffle outputs
and cached blocks are dropped, as they are when an executor dies, forcing Spark to recompute them.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor, wait
from multiprocessing import get_context
from typing import NamedTuple

from pyspark.sql import SparkSession

from hertzline.session import SESSION_SETTINGS, SHARED_FOLDER_SETTING
from tests.support import MAX_CONCURRENT_QUERIES, SHORT_RUN_JVM_OPTIONS, rows

INITIAL_DELAY_SEC = 0.7
# Back off between failures so that even the longest chain of stages eventually completes.
BACKOFF_FACTOR = 1.05


class TrialResult(NamedTuple):
    """Each query's rows without and with executor loss, plus the number of fetch failures."""

    undisturbed: dict[str, list[dict]]
    disturbed: dict[str, list[dict]]
    failed_fetches: int


def run_with_executor_loss(
    queries: Mapping[str, Callable], data_dir: str, scratch_dir: str
) -> TrialResult:
    """Run the queries in an isolated session, first normally and then with executor loss."""
    with ProcessPoolExecutor(1, get_context("spawn")) as process_pool:
        return process_pool.submit(_run_trial, queries, data_dir, scratch_dir).result()


def _run_trial(queries, data_dir, scratch_dir):
    settings = {
        **SESSION_SETTINGS,
        SHARED_FOLDER_SETTING: f"{scratch_dir}/shared",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.stage.maxConsecutiveAttempts": "1000",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": scratch_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxPlanStringLength": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    with SparkSession.builder.master("local[8,4]").config(
        map=settings
    ).getOrCreate() as spark:
        spark.sparkContext.setLogLevel("OFF")
        event_log_path = f"{scratch_dir}/{spark.sparkContext.applicationId}"

        def run_query(name):
            try:
                return rows(queries[name](spark, data_dir))
            except Exception as error:
                # JVM exceptions cannot be pickled and sent to the parent process.
                raise RuntimeError(f"{name}: {error}") from None

        with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            baseline_results = dict(zip(queries, pool.map(run_query, queries)))
            futures = {name: pool.submit(run_query, name) for name in queries}
            delay_sec = INITIAL_DELAY_SEC
            while wait(futures.values(), delay_sec).not_done:
                _simulate_executor_loss(spark)
                delay_sec *= BACKOFF_FACTOR
        recovered_results = {name: future.result() for name, future in futures.items()}
    with open(event_log_path) as events:
        failed_fetches = sum('"Reason":"FetchFailed"' in event for event in events)
    return TrialResult(baseline_results, recovered_results, failed_fetches)


def _simulate_executor_loss(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)
