"""Test tables, topics and landing file readers."""

import json
import os
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.sql import functions as F

from hertzline.schemas import (
    BOOLEAN,
    LONG,
    TOMBSTONE_COLUMN,
    STRING,
    conform_to_schema,
    build_schema,
    create_local_df,
)
from hertzline.sources.archive import open_archive, read_history, read_time_range
from hertzline.sources.folders import Folder
from hertzline.sources.landing import PollFiles, read_collector_files
from hertzline.sources.tables import AppendTable, KeyedTable, SnapshotTable, superseded
from hertzline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests.support import at, history, history_row, log, rows, values

DAY = 86_400
ENTRY_SCHEMA = build_schema(key=STRING, value=LONG)


def make_three_partition_history(spark):
    undated_row = history_row(station="undated", event_date=None)
    return history(
        spark,
        [history_row(0, station="1st"), history_row(DAY, station="2nd"), undated_row],
    )


def test_append_is_idempotent_per_commit_id(spark, tmp_path):
    table = AppendTable(str(tmp_path))
    for commit_id in ("one", "two", "one"):
        table.append(spark.range(2), commit_id)
    assert values(table.read(spark), "id") == [0, 0, 1, 1]


def test_compaction_preserves_rows_and_last_commit_id(spark, tmp_path, monkeypatch):
    table = AppendTable(str(tmp_path))
    for batch in range(4):
        table.append(spark.range(batch, batch + 1), f"job-{batch}")
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "finish_swap", lambda folder: None)
        table.compact(spark)
    assert values(table.read(spark), "id") == [0, 1, 2, 3]
    table.compact(spark)
    table.append(spark.range(9), "job-3")
    assert values(table.read(spark), "id") == [0, 1, 2, 3]
    assert len(Folder(spark, table.path).children()) == 2


def test_failed_write_preserves_latest_snapshot(spark, tmp_path):
    table = SnapshotTable(str(tmp_path))
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(3).filter(F.assert_true(F.col("id") < 2, "disk full").isNull())
        )
    assert values(table.read(spark), "id") == [0, 1]
    assert [entry.name for entry in superseded(spark, table.path)] == ["v000001"]


def test_retry_completes_append_interrupted_between_partitions(
    spark, tmp_path, monkeypatch
):
    archive = open_archive(str(tmp_path))
    original_move_to = Folder.move_to
    move_counter = count(1)

    def fail_after_two_moves(source, target):
        if next(move_counter) >= 3:
            raise OSError("lost the cluster")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_after_two_moves)
        archive.append(make_three_partition_history(spark), "batch")
    assert archive.read(spark).count() == 1
    for _ in range(2):
        archive.append(make_three_partition_history(spark), "batch")
    assert values(archive.read(spark), "station") == ["1st", "2nd", "undated"]
    assert spark.read.parquet(archive.path).count() == 3


def test_replace_clears_other_partitions_and_allows_later_appends(spark, tmp_path):
    archive = open_archive(str(tmp_path))
    archive.append(make_three_partition_history(spark), "old")
    replacement_rows = [history_row(0, station="a"), history_row(5 * DAY, station="b")]
    archive.replace(history(spark, replacement_rows))
    assert values(read_history(spark, archive.path), "station") == ["a", "b"]
    archive.append(make_three_partition_history(spark), "new")
    assert values(archive.read(spark), "station") == ["1st", "2nd", "a", "b", "undated"]
    assert spark.read.parquet(archive.path).count() == 5


def test_rewrite_skips_partition_with_concurrent_append(spark, tmp_path):
    archive = open_archive(str(tmp_path))
    archive.append(make_three_partition_history(spark), "old")

    def uppercase_with_concurrent_append(df):
        archive.append(history(spark, [history_row(0, station="late")]), "late")
        return df.withColumn("station", F.upper("station"))

    archive.rewrite(spark, uppercase_with_concurrent_append)
    assert values(archive.read(spark), "station") == ["1st", "2ND", "UNDATED", "late"]


def test_read_time_range_prunes_date_partitions(spark, tmp_path):
    seconds = [-DAY, -0.000001, 0, DAY / 2 - 0.000001, DAY / 2]
    open_archive(str(tmp_path)).append(
        history(spark, list(map(history_row, seconds))), "all"
    )
    result_df = read_time_range(
        spark, str(tmp_path), datetime(2024, 3, 1, 12), at(DAY / 2)
    )
    assert values(result_df, "event_ts") == [at(0), at(DAY / 2 - 0.000001)]
    assert {file.split("/")[-2] for file in result_df.inputFiles()} == {
        "event_date=2024-03-01"
    }


def test_read_history_supports_partitioned_and_unpartitioned_data(spark, tmp_path):
    make_three_partition_history(spark).write.parquet(str(tmp_path / "flat"))
    make_three_partition_history(spark).write.partitionBy("event_date").parquet(
        str(tmp_path / "daily")
    )
    for layout in ("flat", "daily"):
        event_dates = values(read_history(spark, str(tmp_path / layout)), "event_date")
        assert event_dates == [None, date(2024, 3, 1), date(2024, 3, 2)]


def test_keyed_table_keeps_latest_change_across_compactions(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "missing"), ENTRY_SCHEMA, ["key"], fold_every=2)
    assert (
        table.read(spark).isEmpty() and table.read(spark).columns == ENTRY_SCHEMA.names
    )
    change_schema = build_schema(key=STRING, value=LONG, **{TOMBSTONE_COLUMN: BOOLEAN})
    commits = {
        "first": [("a", 1, None), ("b", 1, None), (None, 1, None), ("c", 1, None)],
        "second": [("a", None, False), ("b", 1, True), ("c", 1, True)],
        "third": [("c", 3, False)],
        "fourth": [(None, 4, None)],
    }
    for commit_id, changes in commits.items():
        table.upsert(create_local_df(spark, changes, change_schema), commit_id)
        table.upsert(create_local_df(spark, [("retried", 0)], ENTRY_SCHEMA), commit_id)
    assert values(table.read(spark), "key", "value") == [
        (None, 4),
        ("a", None),
        ("c", 3),
    ]
    assert len(superseded(spark, table.path)) == 2


@pytest.mark.parametrize("slower", ["fold", "upsert"])
def test_upsert_survives_concurrent_compaction(spark, tmp_path, monkeypatch, slower):
    table = KeyedTable(str(tmp_path), ENTRY_SCHEMA, ["key"])
    original_stage = Folder.stage
    table.upsert(create_local_df(spark, [("a", 1)], ENTRY_SCHEMA), "first")
    operations = {
        "fold": lambda: table.fold(spark),
        "upsert": lambda: table.upsert(
            create_local_df(spark, [("b", 2)], ENTRY_SCHEMA), "second"
        ),
    }
    slow_operation, [fast_operation] = operations.pop(slower), operations.values()

    def stage_after_concurrent_write(folder, write):
        monkeypatch.undo()
        fast_operation()
        return original_stage(folder, write)

    monkeypatch.setattr(Folder, "stage", stage_after_concurrent_write)
    slow_operation()
    assert values(table.read(spark), "key", "value") == [("a", 1), ("b", 2)]


def test_conform_to_schema_casts_fills_and_drops_columns(spark):
    input_df = spark.range(1).selectExpr("7 AS key", "id AS other")
    assert rows(conform_to_schema(input_df, ENTRY_SCHEMA)) == [
        {"key": "7", "value": None}
    ]


def test_folder_topic_messages_have_null_key(spark, tmp_path):
    FolderTopic(str(tmp_path), "out").publish(log(spark, [(0, "{}")]), "only")
    assert values(
        AppendTable(str(tmp_path)).read(spark), "topic", "key", "payload"
    ) == [("out", None, "{}")]


def test_kafka_rows_map_to_log_records_and_back(spark):
    kafka_df = spark.range(1).selectExpr(
        "'t' AS topic",
        "2 AS partition",
        "9L AS offset",
        "now() AS timestamp",
        "X'C3A9' AS value",
    )
    records_df = from_kafka(kafka_df)
    assert records_df.dtypes == log(spark, []).dtypes
    assert rows(to_kafka(records_df)) == [{"key": None, "value": "é"}]


def test_kafka_partitions_without_committed_offset_start_at_latest(spark):
    topic = open_topic("kafka://broker:9092", "t")
    assert (
        topic
        == KafkaTopic("broker:9092", "t")
        == open_topic("kafka://broker:9092/t", "other")
    )
    schema = build_schema(topic=STRING, partition_no=LONG, next_offset=LONG)
    options = topic.source_options(
        create_local_df(spark, [("t", 1, 40), ("u", 0, 5)], schema), 200
    )
    assert json.loads(options["startingOffsets"]) == {"t": {"0": -1, "1": 40, "2": -1}}
    assert (options["maxOffsetsPerTrigger"], options["failOnDataLoss"]) == (
        "200",
        "false",
    )


def test_kafka_url_sets_options_and_batch_size_is_bounded():
    topic = open_topic("kafka://one:1,two:2/t?partitions=12&acks=1", "other")
    assert (topic.servers, topic.name, topic.partitions) == ("one:1,two:2", "t", 12)
    assert topic.sink_options()["kafka.acks"] == "1"
    assert int(topic.source_options("latest")["maxOffsetsPerTrigger"]) > 0


def test_text_files_are_read_as_polls(spark, tmp_path):
    file = tmp_path / "oak" / "poller-1" / "0001.xml"
    file.parent.mkdir(parents=True)
    file.write_text("<r>\n</r>\n")
    os.utime(file, (0, at(0).timestamp()))
    [poll] = rows(PollFiles(str(tmp_path)).read(spark).drop("poll_id"))
    assert list(poll.values()) == [at(0), "poller-1", "oak", "<r>\n</r>\n"]


def test_collector_files_are_read_with_line_numbers(spark, tmp_path):
    (tmp_path / "a.jsonl").write_bytes(b"{}\r\n\nlast\n")
    lines_df = read_collector_files(spark, str(tmp_path))
    assert values(lines_df, *lines_df.columns) == [
        ("a.jsonl", 1, "{}"),
        ("a.jsonl", 2, ""),
        ("a.jsonl", 3, "last"),
    ]


def test_collector_line_numbers_are_consecutive_across_input_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "a.jsonl").write_text(
        "".join(f"{number}\n" for number in range(1, 1_001))
    )
    lines_df = read_collector_files(spark, str(tmp_path))
    assert values(lines_df, "line_no", "line_text") == [
        (n, str(n)) for n in range(1, 1_001)
    ]
