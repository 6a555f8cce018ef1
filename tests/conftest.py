"""Shared Spark session and dataset fixtures."""

import os
from functools import cache

import pytest
from pyspark.sql import SparkSession

from hertzline.session import SESSION_SETTINGS
from tests.awkward_data import write_dataset
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in UTC+05:45 to expose any dependence on the session time zone."""
    settings = {
        **SESSION_SETTINGS,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Simulate large inputs with multiple partitions, no auto-broadcast and tiny Arrow batches."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


@pytest.fixture(scope="session")
def open_dataset(spark, tmp_path_factory):
    @cache
    def open_by_name(name):
        if name in ("awkward", "empty"):
            folder = tmp_path_factory.mktemp(name)
            write_dataset(folder, empty=name == "empty")
            return Dataset(spark, str(folder))
        return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))

    return open_by_name


@pytest.fixture(scope="session")
def stored(open_dataset):
    """Return the realistic dataset at scale factor 0.01."""
    return open_dataset("sf0.01")


@pytest.fixture(scope="session")
def awkward(open_dataset):
    """Return the small edge-case dataset of malformed rows, ties and boundary values."""
    return open_dataset("awkward")


@pytest.fixture(scope="session", params=["awkward", "sf0.01"])
def dataset(request, open_dataset):
    """Parametrize a test over the edge-case and realistic datasets."""
    return open_dataset(request.param)
