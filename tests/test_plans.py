"""Test that physical plans avoid unnecessary reads and parse each message once."""

import re
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from hertzline import session
from hertzline.operators.alert_analysis import alert_context
from hertzline.operators.readings import get_station_readings
from hertzline.plans.catalog import discover_queries
from hertzline.session import SHARED_FOLDER_SETTING, materialize
from hertzline.sources.dataset import load
from tests.support import with_read_counter, rows


@pytest.fixture
def plan_of(awkward, configure, capsys, monkeypatch):
    """Return a function that captures a query's intermediate table plans, then its final plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    original_write = session._written
    monkeypatch.setattr(
        session, "_written", lambda df, path: df.explain() or original_write(df, path)
    )

    def explain(query_name):
        discover_queries()[query_name](awkward.spark, awkward.folder).explain()
        return capsys.readouterr().out

    return explain


def test_alert_context_reads_history_once(spark, awkward):
    history_df = load(spark, awkward.folder, "telemetry_history")
    instrumented_df, read_counter = with_read_counter(history_df)
    rows(
        alert_context(
            load(spark, awkward.folder, "alert_index"),
            get_station_readings(instrumented_df),
        )
    )
    assert read_counter.value == history_df.count()


def test_materialize_writes_to_configured_shared_folder(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    spark.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    try:
        files = materialize(spark.range(1), "numbers").inputFiles()
    finally:
        spark.conf.unset(SHARED_FOLDER_SETTING)
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_temporary_tables_are_removed_after_failure(spark):
    materialized_df = materialize(spark.range(1), "numbers")
    with pytest.raises(KeyError), session.temporary_tables(
        spark, "numbers"
    ) as materialize_temp:
        file = Path(urlsplit(materialize_temp(materialized_df).inputFiles()[0]).path)
        assert file.exists()
        raise KeyError("the job fails")
    assert not file.parent.exists() and materialized_df.count() == 1
