"""Tests that archive maintenance jobs are idempotent and never lose stored files."""

import json
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from hertzline.jobs import history as upkeep
from hertzline.plans.archive import history_range_read
from hertzline.schemas import COLLECTOR_LINE_SCHEMA, create_local_df
from hertzline.sources.archive import open_archive, read_history
from hertzline.sources.folders import Folder
from hertzline.sources.site import Site
from hertzline.sources.tables import SnapshotTable
from hertzline.sources.topics import FolderTopic
from tests.support import at, history, history_row, log, polls, rows, telemetry, values

HOUR = 3_600
DAY = 86_400


@pytest.fixture
def archive(spark, tmp_path):
    """Yield the path of a two-day archive and verify on teardown that no original file was lost."""
    archive_dir = tmp_path / "history"
    upkeep.import_history(
        history(spark, [history_row(0), history_row(DAY)]), str(archive_dir)
    )
    original_contents = {file.read_bytes() for file in archive_dir.rglob("*.parquet")}
    yield str(archive_dir)
    assert original_contents <= {
        file.read_bytes() for file in archive_dir.rglob("*.parquet")
    }


def corrupt_day_partition(archive, day):
    """Add an invalid Parquet file to a date partition so that any job reading it fails."""
    partition_dir = Path(archive, f"event_date={day}")
    partition_dir.mkdir(exist_ok=True)
    (partition_dir / "spoilt.parquet").write_text("no Parquet")


def read_raw_parquet_values(spark, archive, *columns):
    """Return column values from a plain Parquet read, asserting they match ``read_history``."""
    raw_values = values(spark.read.parquet(archive), *columns)
    assert raw_values == values(read_history(spark, archive), *columns)
    return raw_values


def collector_lines(spark, *seconds):
    timestamps = (f"{at(second):%d.%m.%Y %H:%M:%S}" for second in seconds)
    texts = [
        json.dumps({"n": "A", "z": timestamp, "f1": 50.5}) for timestamp in timestamps
    ]
    return create_local_df(
        spark, [("f", *line) for line in enumerate(texts)], COLLECTOR_LINE_SCHEMA
    )


@contextmanager
def stopping_after(monkeypatch, max_renames):
    original_move_to = Folder.move_to
    move_counter = count()

    def move_or_fail(source, target):
        if next(move_counter) >= max_renames:
            raise OSError("lost the cluster")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(Folder, "move_to", move_or_fail)
        yield


def test_merge_inserts_each_new_key_once(spark, archive):
    null_ts_payload = telemetry(**{"@timestamp": None})
    arrivals = [
        (0, telemetry(0, 49)),
        (2, telemetry(5, 51)),
        (1, telemetry(5, 52)),
        (3, null_ts_payload),
    ]
    for _ in range(2):
        upkeep.merge_log(log(spark, arrivals), archive)
        history_df = read_history(spark, archive)
        expected = [(None, 50), (at(0), 50), (at(5), 52), (at(DAY), 50)]
        assert values(history_df, "event_ts", "frequency_hz") == expected
    assert sum("2024-03-02" in file for file in history_df.inputFiles()) == 1


def test_merge_prunes_unrelated_partitions(spark, archive):
    wrong_partition_row = history_row(7, event_date=date(2020, 1, 1))
    upkeep.import_history(
        history(spark, [wrong_partition_row, history_row(8, event_date=None)]), archive
    )
    corrupt_day_partition(archive, "2024-03-02")
    seconds = [0, 7, 8, 9, 400 * DAY]
    upkeep.merge_log(
        log(spark, [(0, telemetry(second)) for second in seconds]), archive
    )
    days = [None, date(2020, 1, 1), at(0).date(), at(400 * DAY).date()]
    assert values(open_archive(archive).read(spark, days), "event_ts") == list(
        map(at, seconds)
    )


def test_backfill_reads_only_partitions_within_tolerance(spark, archive):
    upkeep.import_history(history(spark, [history_row(-DAY / 2 - 5)]), archive)
    corrupt_day_partition(archive, "2024-03-02")
    lines_df = collector_lines(spark, -DAY / 2 + 5, -DAY / 2 + 6)
    assert values(upkeep.backfill_from_collector(lines_df, archive), "event_ts") == [
        at(-DAY / 2 + 6)
    ]


def test_range_read_scans_site_archive_in_place(spark, tmp_path):
    site = Site(str(tmp_path))
    upkeep.import_history(history(spark, [history_row(0)]), site.history)
    corrupt_day_partition(site.history, "2024-03-02")
    result_df = history_range_read(spark, site.root)
    assert values(result_df, "event_ts") == [at(0)]
    assert all(site.history in file for file in result_df.inputFiles())


def test_backfill_inserts_only_rows_in_gaps(spark, archive):
    lines_df = collector_lines(spark, -10, 10, 11, 11, 12)
    assert values(upkeep.backfill_from_collector(lines_df, archive), "event_ts") == [
        at(11),
        at(12),
    ]
    assert upkeep.backfill_from_collector(lines_df, archive).isEmpty()
    assert values(read_history(spark, archive), "abs_deviation_mhz") == [0, 0, 500, 500]


def test_compaction_deduplicates_into_one_file_per_partition(spark, archive):
    edge_case_row = history_row(1, frequency=float("nan"), station=None)
    for _ in range(2):
        upkeep.import_history(
            history(spark, [history_row(0), history_row(DAY), edge_case_row]), archive
        )
    metric_columns = ("rows_before", "rows_after", "stations", "files_after")
    first_day_report = upkeep.compact_and_report(spark, archive, [date(2024, 3, 1)])
    assert values(first_day_report, *metric_columns) == [(5, 2, 1, 1)]
    full_report = upkeep.compact_and_report(spark, archive)
    assert values(full_report, *metric_columns) == [(2, 2, 1, 1), (3, 1, 1, 1)]
    assert read_raw_parquet_values(spark, archive, "event_ts") == [
        at(0),
        at(1),
        at(DAY),
    ]
    assert len(spark.read.parquet(archive).inputFiles()) == 2


@pytest.mark.parametrize("renames", range(6))
def test_compaction_interrupted_at_any_rename_loses_no_rows(
    spark, archive, monkeypatch, renames
):
    with stopping_after(monkeypatch, renames):
        upkeep.compact(spark, archive)
    assert values(read_history(spark, archive), "event_ts") == [at(0), at(DAY)]
    upkeep.import_history(history(spark, [history_row(1)]), archive)
    upkeep.compact(spark, archive)
    assert read_raw_parquet_values(spark, archive, "event_ts") == [
        at(0),
        at(1),
        at(DAY),
    ]


def test_compacted_files_are_sorted_by_event_time(spark, archive):
    descending_rows = [history_row(second) for second in range(50, 0, -1)]
    upkeep.import_history(history(spark, descending_rows), archive)
    upkeep.compact(spark, archive)
    for file in read_history(spark, archive).inputFiles():
        timestamps = [row["event_ts"] for row in rows(spark.read.parquet(file))]
        assert timestamps == sorted(timestamps)


def test_rebuild_overwrites_existing_data(spark, archive, tmp_path):
    dead_letter_table = SnapshotTable(str(tmp_path / "letters"))
    for _ in range(2):
        upkeep.rebuild(
            polls(spark, ["<r><f1>49.5</f1></r>", ""]), archive, dead_letter_table.path
        )
        assert read_raw_parquet_values(spark, archive, "frequency_hz") == [49.5]
        assert values(dead_letter_table.read(spark), "dlq_reason") == ["fetch_fail"]


@pytest.mark.parametrize("renames", [0, 2, 3])
def test_clock_repair_is_idempotent_after_interruption(
    spark, archive, monkeypatch, renames
):
    def make_skewed_row(second, skew_sec):
        return history_row(
            second + skew_sec, station="B", ingest_ts=at(second).isoformat()
        )

    before_midnight = -DAY / 2 - 60
    clock_skews = [2 * HOUR - 2, HOUR / 2, HOUR / 2 - 1, 14.5 * HOUR, -HOUR]
    upkeep.import_history(
        history(
            spark, [make_skewed_row(before_midnight, skew) for skew in clock_skews]
        ),
        archive,
    )
    unaffected_files = open_archive(archive).read(spark, [at(DAY).date()]).inputFiles()
    with stopping_after(monkeypatch, renames):
        upkeep.repair_clocks(spark, archive)
    for _ in range(2):
        upkeep.repair_clocks(spark, archive)
    residual_skews = [-2, -HOUR / 2, *clock_skews[2:]]
    timestamps = sorted(
        [at(0), at(DAY), *(at(before_midnight + skew) for skew in residual_skews)]
    )
    assert read_raw_parquet_values(spark, archive, "event_ts", "event_date") == [
        (t, t.date()) for t in timestamps
    ]
    assert set(unaffected_files) <= set(read_history(spark, archive).inputFiles())


def test_republished_messages_get_unique_partition_offsets(spark, archive, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), "telemetry")
    topic.publish(log(spark, [(0, telemetry())]), "live")
    for _ in range(2):
        upkeep.republish(read_history(spark, archive), topic)
    assert len(set(values(topic.read(spark), "partition_no", "offset_no"))) == 5
