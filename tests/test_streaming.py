"""Test streaming jobs with restarts, crashes and late data. Malformed messages are synthetic."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from hertzline import names
from hertzline.operators.offsets import get_group_offsets
from hertzline.operators.telemetry import NUMBER_FIELDS, TEXT_FIELDS
from hertzline.schemas import OFFSET_COMMIT_SCHEMA, create_local_df
from hertzline.session import run_concurrently
from hertzline.settings import RuleSettings
from hertzline.sources.alert_store import open_alert_store
from hertzline.sources.archive import read_history
from hertzline.sources.folders import Folder
from hertzline.sources.landing import PollFiles, PollTable
from hertzline.sources.site import Site
from hertzline.sources.tables import AppendTable, KeyedTable
from hertzline.sources.topics import LATEST
from hertzline.streaming import monitors
from hertzline.streaming.archiver import start_archiver
from hertzline.streaming.dedup import start_dedup
from hertzline.streaming.detectors import (
    DetectorOutputs,
    start_deviation_detector,
    start_rule_detector,
)
from hertzline.streaming.indexer import start_indexer
from hertzline.streaming.ingest import IngestOutputs, start_ingest
from hertzline.streaming.runner import StreamSettings, await_all
from tests.support import alert, at, log, polls, telemetry, values

VALID_POLL = "<r><f<f_864>50.03</f_864><n>A</n><z>01.03.2024 12:00:00</z></r>"


class StreamingHarness:
    """Publish test records to a site's topics incrementally. Each run restarts the job."""

    def __init__(self, spark, root):
        self.spark, self.site = spark, Site(str(root))
        self.telemetry = self.site.topic(names.TELEMETRY_TOPIC)
        self.table = self.site.table("live")
        self.stream = StreamSettings.backfill(self.site.checkpoint("job"))
        self._sent = 0

    def send(self, *messages, topic=names.TELEMETRY_TOPIC, offset=None):
        records_df = log(self.spark, messages, self._sent if offset is None else offset)
        self.site.topic(topic).publish(records_df, f"from-{self._sent}")
        self._sent += len(messages)

    def run(self, start_job, *locations, **settings):
        await_all(start_job(self.spark, *locations, self.stream, **settings))


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def run_with_crash(monkeypatch, run_job, table_class, method_name, after_writing):
    """Run a job with a failure injected just before or after a write to the given table class."""
    original_write = getattr(table_class, method_name)

    def inject_failure(*args):
        if after_writing:
            original_write(*args)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table_class, method_name, inject_failure)
        run_job()


def make_warning_records(*seconds):
    return [(second, telemetry(second, 50.03)) for second in seconds]


def test_ingest_routes_each_poll_exactly_once_after_crash(spark, rig, monkeypatch):
    source = PollTable(rig.site.table("polls"))
    outputs = IngestOutputs.at(rig.site)
    run_job = partial(rig.run, start_ingest, source, outputs)
    AppendTable(source.path).append(polls(spark, [VALID_POLL, None, "<r>"]), "first")
    run_with_crash(monkeypatch, run_job, AppendTable, "append", after_writing=True)
    AppendTable(source.path).append(
        polls(spark, ["<r/>", VALID_POLL], first_id=3), "second"
    )
    run_job()

    poll_ids_by_route = {
        outputs.telemetry: [0, 4],
        outputs.raw: [0, 4],
        outputs.dead_letters: [1, 2, 3],
    }
    for route, poll_ids in poll_ids_by_route.items():
        assert values(route.table.read(spark), "poll_id") == poll_ids
        assert values(route.topic.read(spark), "offset_no") == poll_ids
    record, raw, dead_letter = (
        json.loads(values(route.topic.read(spark), "offset_no", "payload")[0][1])
        for route in poll_ids_by_route
    )
    assert tuple(record) == TEXT_FIELDS + NUMBER_FIELDS
    assert (record["stream"], record["event_type"]) == ("telemetry", "grid_frequency")
    assert record["grid"] == "continental_europe"
    assert record["ingest_ts"] == "2024-03-01T12:00:00.000Z"
    assert (
        raw["original"].startswith("<r><f_864>") and dead_letter["tag"] == "fetch_fail"
    )


def test_ingest_reads_landed_text_files(spark, rig, tmp_path):
    file = tmp_path / "landed" / "oak" / "poller" / "1.xml"
    file.parent.mkdir(parents=True)
    file.write_text(VALID_POLL)
    outputs = IngestOutputs.at(rig.site)
    rig.run(start_ingest, PollFiles(str(tmp_path / "landed")), outputs)
    assert values(outputs.telemetry.table.read(spark), "source", "frequency_hz") == [
        ("oak", 50.03)
    ]


def test_latest_skips_backlog_only_on_first_start(spark, rig):
    rig.stream = replace(rig.stream, start=LATEST)
    for second in (0, 1, 2):
        rig.send(*make_warning_records(second))
        rig.run(start_archiver, rig.telemetry, rig.site.history)
    assert values(read_history(spark, rig.site.history), "event_ts") == [at(1), at(2)]


def test_latest_reads_commit_staged_before_start(spark, rig):
    topic_folder = Folder(spark, rig.telemetry.path)
    staged_folder = topic_folder.stage(
        log(spark, make_warning_records(0), first_offset=50).write.parquet
    )
    rig.send(*make_warning_records(1))
    rig.stream = replace(rig.stream, start=LATEST)
    rig.run(start_archiver, rig.telemetry, rig.site.history)
    staged_folder.move_to(topic_folder / "slow-writer")
    for _ in range(2):
        rig.run(start_archiver, rig.telemetry, rig.site.history)
    assert values(read_history(spark, rig.site.history), "event_ts") == [at(0)]


def test_order_sensitive_downstream_jobs_are_independent_of_batch_size(
    spark, rig, configure
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    configure({"spark.sql.shuffle.partitions": "3", **no_coalesce_conf})
    stations = "AAAAAAAAB" * 10
    timestamps = (
        f"{at(10 * (number - number % 4)):%d.%m.%Y %H:%M:%S}" for number in range(90)
    )
    messages = [
        f"<r><f1>50.03</f1><n>{n}</n><z>{z}</z></r>"
        for n, z in zip(stations, timestamps)
    ]
    source = PollTable(rig.site.table("polls"))
    AppendTable(source.path).append(polls(spark, messages).coalesce(1), "all")
    rig.run(start_ingest, source, IngestOutputs.at(rig.site))
    assert len(rig.telemetry.read(spark).inputFiles()) == 3

    def run_downstream_jobs(batch_size):
        site = Site(f"{rig.site.root}/batches-of-{batch_size}")
        make_settings = partial(
            StreamSettings.on_site, site, until_caught_up=True, batch_size=batch_size
        )
        outputs = DetectorOutputs.for_rules(site)
        clean_topic = site.topic(names.CLEAN_TELEMETRY_TOPIC)
        await_all(
            start_rule_detector(spark, rig.telemetry, outputs, make_settings("rules")),
            start_dedup(spark, rig.telemetry, clean_topic, make_settings("dedup")),
            monitors.start_silences(
                spark, rig.telemetry, site.table("live"), make_settings("silences")
            ),
        )
        return (
            values(outputs.table.read(spark), "offset_no", "alert_type"),
            values(clean_topic.read(spark), "offset_no"),
            values(
                monitors.open_silence_table(site.table("live")).read(spark),
                "last_heard_at",
            ),
        )

    size_one_results, size_two_results, default_results = run_concurrently(
        spark, [partial(run_downstream_jobs, size) for size in (1, 2, None)]
    )
    assert size_one_results == size_two_results == default_results and list(
        map(len, default_results)
    ) == [13, 33, 9]


def test_out_of_order_records_are_quarantined_and_counted(spark, rig, caplog):
    outputs = DetectorOutputs.for_rules(rig.site)
    silence_settings = StreamSettings.backfill(rig.site.checkpoint("silences"))
    for seconds in [(0, 500), (250, 510)]:
        rig.send(*make_warning_records(*seconds))
        rig.run(start_rule_detector, rig.telemetry, outputs)
        await_all(
            monitors.start_silences(spark, rig.telemetry, rig.table, silence_settings)
        )
    assert values(outputs.set_aside.read(spark), "offset_no", "reason") == [
        (2, "out_of_order")
    ]
    out_of_order_df = AppendTable(f"{silence_settings.checkpoint}/out_of_order").read(
        spark
    )
    assert values(out_of_order_df, "start_ts", "records") == [(at(250), 1)]
    assert "1 records set aside as out_of_order" in caplog.messages


def test_rule_alerts_are_stored_exactly_once_across_replays(spark, rig):
    outputs = DetectorOutputs.for_rules(rig.site)
    malformed_event = telemetry(
        station="B", frequency_hz="n/a", **{"@timestamp": "soon"}
    )
    rig.send((0, telemetry(0, 50.2)), (0, malformed_event))
    for checkpoint in ("first", "replay"):
        rig.stream = StreamSettings.backfill(rig.site.checkpoint(checkpoint))
        rig.run(start_rule_detector, rig.telemetry, outputs)
    rig.stream = StreamSettings.backfill(rig.site.checkpoint("indexer"))
    rig.run(
        start_indexer, outputs.topic, rig.site.alert_store, rig.site.table("rejects")
    )
    stored_df = outputs.store.read(spark)
    ingest_ts = at(0).isoformat()
    assert values(
        stored_df, "alert_type", "event_ts", "raw.frequency_hz", "raw.ingest_ts"
    ) == [
        ("DATA_BAD_TYPE", None, None, ingest_ts),
        ("FREQ_DEVIATION_CRIT", at(0), 50.2, ingest_ts),
        ("FREQ_OUT_OF_BAND", at(0), 50.2, ingest_ts),
    ]


def test_offsets_are_committed_after_outputs_and_never_decrease(
    spark, rig, monkeypatch
):
    topic = names.MODEL_ALERT_TOPIC
    commit_table = AppendTable(rig.stream.commits_path, OFFSET_COMMIT_SCHEMA)
    run_job = partial(
        rig.run, start_indexer, rig.site.topic(topic), rig.site.alert_store, rig.table
    )
    rig.send((0, alert()), (0, "[]"), topic=topic, offset=40)
    run_with_crash(monkeypatch, run_job, KeyedTable, "upsert", after_writing=False)
    assert commit_table.read(spark).isEmpty()
    run_job()
    rig.send((0, alert()), topic=topic, offset=3)
    run_job()
    assert (
        values(commit_table.read(spark), "group_id", "next_offset")
        == [(names.INDEXER_GROUP, 42)] * 2
    )


def test_consumer_group_offsets_apply_only_on_first_run(spark, rig):
    outputs = DetectorOutputs.for_rules(rig.site)
    for seconds, next_offset in [((0, 200), 1), ((250, 330), 99)]:
        rig.send(*make_warning_records(*seconds))
        commit = ("group", names.TELEMETRY_TOPIC, 0, next_offset, at(0))
        starting_offsets = get_group_offsets(
            create_local_df(spark, [commit], OFFSET_COMMIT_SCHEMA), "group"
        )
        rig.stream = replace(rig.stream, start=starting_offsets)
        rig.run(start_rule_detector, rig.telemetry, outputs)
    assert values(outputs.table.read(spark), "alert_generated_at") == [at(200), at(330)]


def test_cooldown_expires_by_wall_clock(spark, rig):
    outputs = DetectorOutputs.for_rules(rig.site)
    rule_settings = RuleSettings(cooldown_sec=1, stale_sec=2**31 - 1)
    for _ in range(2):
        rig.send(*make_warning_records(0, 0))
        rig.run(
            start_rule_detector,
            rig.telemetry,
            outputs,
            settings=rule_settings,
            wall_clock=True,
        )
        sleep(rule_settings.cooldown_sec)
    assert values(outputs.table.read(spark), "offset_no") == [0, 2]


def test_latest_does_not_require_increasing_offsets(spark, rig):
    rig.stream = replace(rig.stream, start=LATEST)
    for second, offset in [(0, 900), (1, 5)]:
        rig.send(*make_warning_records(second), offset=offset)
        rig.run(start_archiver, rig.telemetry, rig.site.history)
    assert values(read_history(spark, rig.site.history), "event_ts") == [at(1)]


def test_latest_skips_no_records_on_restart(spark, rig):
    for second in (0, 1):
        rig.send(*make_warning_records(second))
        rig.run(start_archiver, rig.telemetry, rig.site.history)
        rig.stream = replace(rig.stream, start=LATEST)
    assert values(read_history(spark, rig.site.history), "event_ts") == [at(0), at(1)]


def test_new_batches_are_written_after_checkpoint_loss(spark, rig):
    rig.send(*make_warning_records(0))
    rig.run(start_archiver, rig.telemetry, rig.site.history)
    rig.send(*make_warning_records(1))
    rig.stream = StreamSettings.backfill(rig.site.checkpoint("fresh"))
    rig.run(start_archiver, rig.telemetry, rig.site.history)
    assert values(read_history(spark, rig.site.history), "event_ts") == [
        at(0),
        at(0),
        at(1),
    ]


def test_live_job_processes_records_as_they_arrive(spark, rig):
    alert_topic = rig.site.topic(names.DEVIATION_ALERT_TOPIC)
    live_settings = StreamSettings(rig.stream.checkpoint, interval_sec=0)
    query = start_deviation_detector(spark, rig.telemetry, alert_topic, live_settings)
    try:
        for count in (1, 2):
            rig.send(*make_warning_records(count), (count, telemetry()))
            query.processAllAvailable()
            query.processAllAvailable()
            assert alert_topic.read(spark).count() == count
    finally:
        query.stop()


@pytest.mark.parametrize("after_writing", [False, True])
def test_cooldown_timers_survive_restart_and_crash(
    spark, rig, monkeypatch, after_writing
):
    outputs = DetectorOutputs.for_rules(rig.site)
    run_job = partial(rig.run, start_rule_detector, rig.telemetry, outputs)
    rig.send(*make_warning_records(0, 100, 130), (140, "{cut"))
    run_with_crash(monkeypatch, run_job, KeyedTable, "upsert", after_writing)
    rig.send(*make_warning_records(249, 250))
    run_job()
    expected_send_times = [at(0), at(130), at(250)]
    assert (
        values(outputs.table.read(spark), "alert_generated_at") == expected_send_times
    )
    assert values(outputs.topic.read(spark), "appended_at") == expected_send_times
    assert values(outputs.set_aside.read(spark), "payload") == ["{cut"]


def test_counts_survive_crash_between_output_and_checkpoint(spark, rig, monkeypatch):
    run_job = partial(rig.run, monitors.start_status, rig.telemetry, rig.table)
    rig.send(*make_warning_records(0, 1))
    run_with_crash(monkeypatch, run_job, KeyedTable, "upsert", after_writing=True)
    rig.send(*make_warning_records(2))
    run_job()
    assert values(monitors.open_status_table(rig.table).read(spark), "records") == [3]


def test_dedup_survives_crash_between_output_and_checkpoint(spark, rig, monkeypatch):
    clean_topic = rig.site.topic(names.CLEAN_TELEMETRY_TOPIC)
    run_job = partial(rig.run, start_dedup, rig.telemetry, clean_topic)
    rig.send(*make_warning_records(0, 0))
    run_with_crash(monkeypatch, run_job, AppendTable, "append", after_writing=True)
    rig.send(*make_warning_records(0, 1))
    run_job()
    assert values(clean_topic.read(spark), "offset_no") == [0, 3]


def test_incidents_survive_crash_between_output_and_checkpoint(spark, rig, monkeypatch):
    topic = names.MODEL_ALERT_TOPIC
    run_job = partial(
        rig.run, monitors.start_incidents, rig.site.topic(topic), rig.table
    )
    rig.send((0, alert(0)), topic=topic)
    run_with_crash(monkeypatch, run_job, KeyedTable, "upsert", after_writing=True)
    rig.send((0, alert(0)), (1, alert(-5)), topic=topic, offset=0)
    run_job()
    incidents_df = monitors.open_incident_table(rig.table).read(spark)
    assert values(incidents_df, "start_ts", "alerts") == [(at(-5), 2)]


def test_wall_clock_mode_ignores_arrival_times(spark, rig):
    outputs = DetectorOutputs.for_rules(rig.site)
    started_at = datetime.now(UTC).replace(microsecond=0)
    for seconds in [(0, 1_000), (2_000,)]:
        rig.send(*make_warning_records(*seconds))
        rig.run(start_rule_detector, rig.telemetry, outputs, wall_clock=True)
    sent_df = outputs.table.read(spark)
    first_record_alerts = [(0, "FREQ_DEVIATION_WARN"), (0, "STALE_EVENT")]
    assert values(sent_df, "offset_no", "alert_type") == first_record_alerts
    assert all(
        started_at <= time <= datetime.now(UTC)
        for time in values(sent_df, "alert_generated_at")
    )
    assert len(set(values(outputs.topic.read(spark), "partition_no", "offset_no"))) == 2


def test_indexing_is_idempotent(spark, rig, caplog):
    topic = names.MODEL_ALERT_TOPIC
    rejects_path = rig.site.table("rejects")
    rig.send(
        (0, alert()), (0, alert()), (0, alert(severity="high")), (0, "[]"), topic=topic
    )
    rig.send((0, alert()), topic=topic, offset=0)
    for checkpoint, batch_size in [("first", 1), ("replay", None)]:
        rig.stream = StreamSettings.backfill(
            rig.site.checkpoint(checkpoint), batch_size
        )
        with caplog.at_level("INFO", "hertzline"):
            rig.run(
                start_indexer, rig.site.topic(topic), rig.site.alert_store, rejects_path
            )
        stored_df = open_alert_store(rig.site.alert_store).read(spark)
        assert values(stored_df, "doc_id", "raw.p_anom") == [
            (f"{topic}-0-{n}", 0.7) for n in (0, 1)
        ]
    rejected_ids = values(AppendTable(rejects_path).read(spark), "doc_id")
    assert set(rejected_ids) == {f"{topic}-0-2", f"{topic}-0-3"}
    assert caplog.messages[-1].startswith("2 documents indexed")


def test_dedup_state_persists_across_restart(spark, rig):
    clean_topic = rig.site.topic(names.CLEAN_TELEMETRY_TOPIC)
    duplicate_with_tz_offset = telemetry(**{"@timestamp": "2024-03-01T13:00:00+01:00"})
    rig.send(
        (9, telemetry()), (8, duplicate_with_tz_offset), (8, telemetry(station=None))
    )
    rig.run(start_dedup, rig.telemetry, clean_topic)
    rig.send(
        (1, telemetry(frequency=49)), (10, telemetry(station=None)), (10, telemetry(1))
    )
    rig.run(start_dedup, rig.telemetry, clean_topic)
    assert values(clean_topic.read(spark), "offset_no") == [1, 2, 4, 5]


def test_dedup_emits_redelivered_record_once(spark, rig):
    clean_topic = rig.site.topic(names.CLEAN_TELEMETRY_TOPIC)
    for delivery_count in (2, 1):
        for _ in range(delivery_count):
            rig.send((0, telemetry()), offset=0)
        rig.run(start_dedup, rig.telemetry, clean_topic)
    assert values(clean_topic.read(spark), "offset_no") == [0]


def test_late_record_is_counted_without_reverting_status(spark, rig):
    for message in [(0, telemetry(0, 50.06)), (5, telemetry(-100_000))]:
        rig.send(message)
        rig.run(monitors.start_status, rig.telemetry, rig.table)
    status_df = monitors.open_status_table(rig.table).read(spark)
    assert values(status_df, "state", "records", "last_appended_at") == [
        ("critical", 2, at(5))
    ]


def test_silence_is_reported_while_open_and_closed_when_telemetry_resumes(spark, rig):
    def send_and_get_silences(*messages):
        rig.send(*messages)
        rig.run(monitors.start_silences, rig.telemetry, rig.table)
        return values(
            monitors.open_silence_table(rig.table).read(spark),
            "resumed_at",
            "silent_sec",
        )

    assert send_and_get_silences((0, telemetry()), (60, "unreadable")) == []
    assert send_and_get_silences((61, "unreadable")) == [(None, 61.0)]
    assert send_and_get_silences((90.5, telemetry())) == [(at(90.5), 90.5)]


def test_late_record_retracts_false_positive_silence(spark, rig):
    for messages in [[(0, telemetry()), (70, "unreadable")], [(50, telemetry())]]:
        rig.send(*messages)
        rig.run(monitors.start_silences, rig.telemetry, rig.table)
    assert monitors.open_silence_table(rig.table).read(spark).isEmpty()


def test_late_alert_merges_two_incidents(spark, rig):
    def run_and_get_incidents():
        rig.run(
            monitors.start_incidents, rig.site.topics(*names.ALERT_TOPICS), rig.table
        )
        incidents_df = monitors.open_incident_table(rig.table).read(spark)
        return values(
            incidents_df, "start_ts", "end_ts", "alerts", "detectors", "max_severity"
        )

    rig.send((0, alert(0)), (0, alert(600)), topic=names.MODEL_ALERT_TOPIC)
    assert run_and_get_incidents() == [
        (at(0), at(0), 1, 1, 2),
        (at(600), at(600), 1, 1, 2),
    ]
    rig.send((0, alert(0)), topic=names.MODEL_ALERT_TOPIC, offset=0)
    rig.send(
        (9, alert(300, detector="python_rules", severity=4)),
        topic=names.RULE_ALERT_TOPIC,
    )
    assert run_and_get_incidents() == [(at(0), at(600), 3, 2, 4)]
    rig.send((9, alert(-300)), (9, alert(900)), topic=names.MODEL_ALERT_TOPIC)
    assert run_and_get_incidents() == [(at(-300), at(900), 5, 2, 4)]


def test_confirmations_are_counted_regardless_of_arrival_order(spark, rig):
    def run_and_get_confirmations():
        rig.run(
            monitors.start_confirmations,
            rig.site.topics(*names.ALERT_TOPICS),
            rig.table,
        )
        confirmations_df = monitors.open_confirmation_table(rig.table).read(spark)
        return values(confirmations_df, "event_ts", "confirmations", "max_p_anom")

    midnight = 43_200
    rig.send((0, alert(midnight - 60)), topic=names.MODEL_ALERT_TOPIC)
    assert run_and_get_confirmations() == []
    rig.send((1, alert(0)), (1, alert(midnight)), topic=names.RULE_ALERT_TOPIC)
    assert run_and_get_confirmations() == [(at(0), 0, None), (at(midnight), 1, 0.7)]
    rig.send((0, alert(midnight - 60)), topic=names.MODEL_ALERT_TOPIC, offset=0)
    late_alerts = [
        (2, alert(second, raw={"p_anom": 0.9})) for second in (midnight + 60, 60.000001)
    ]
    rig.send(*late_alerts, topic=names.MODEL_ALERT_TOPIC)
    assert run_and_get_confirmations() == [(at(0), 0, None), (at(midnight), 2, 0.9)]
