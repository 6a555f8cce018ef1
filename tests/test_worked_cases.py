"""Test reports on small datasets against hand-computed results or a real streaming query."""

import json

import pytest

from hertzline import names
from hertzline.operators import (
    alert_analysis,
    balancing,
    grids,
    lateness,
    offsets,
    stations,
)
from hertzline.operators.readings import get_grid_readings, get_station_readings
from hertzline.operators.telemetry import decode_telemetry, history_rows
from hertzline.schemas import (
    ALERT_DOCUMENT_SCHEMA,
    OFFSET_COMMIT_SCHEMA,
    create_local_df,
)
from hertzline.sources.landing import stream_collector_files
from hertzline.sources.site import Site
from hertzline.sources.tables import AppendTable
from hertzline.streaming.failover import start_failover
from hertzline.streaming.runner import StreamSettings, await_all, start_job
from tests.support import (
    alert,
    at,
    make_df,
    history,
    history_row,
    log,
    telemetry,
    values,
)

DAY = 86_400


def readings(spark, *points):
    return get_station_readings(
        history(spark, [history_row(*point) for point in points])
    )


def levels(spark, *points):
    return grids.compute_grid_levels(
        get_grid_readings(history(spark, [history_row(*p) for p in points]))
    )


@pytest.mark.parametrize(
    ("spells", "lost"),
    [
        ([[0, -500, -600]], 1),
        ([[0], [-500, -600]], 2),
        ([[0.0009, 0, -60, -59.9995]], 1),
    ],
)
def test_late_record_count_matches_streaming_watermark_drops(
    spark, tmp_path, spells, lost
):
    """Each record is its own micro-batch. An idle trigger separates the query runs in `spells`."""
    site, sent_count = Site(str(tmp_path)), 0
    topic = site.topic(names.TELEMETRY_TOPIC)
    sink = AppendTable(site.table("passed"))
    settings = StreamSettings.backfill(site.checkpoint("reader"), batch_size=1)
    for run_index, event_seconds in enumerate(spells):
        for second in event_seconds:
            record = 10 * (sent_count + run_index), telemetry(second)
            topic.publish(
                log(spark, [record], sent_count).coalesce(1), f"batch-{sent_count}"
            )
            sent_count += 1
        events_df = decode_telemetry(settings.read(spark, topic), "event_ts")
        deduplicated_df = events_df.withWatermark("event_ts", "60 seconds").distinct()
        await_all(start_job(deduplicated_df, sink.append, settings))
    assert sent_count - sink.read(spark).count() == lost
    assert values(
        lateness.count_late_records(topic.read(spark), [60]), "late_records"
    ) == [lost]


def test_failover_assigns_station_grid_from_history(spark, tmp_path):
    site = Site(str(tmp_path))
    landing_dir = tmp_path / "lines"
    landing_dir.mkdir()
    lines = (
        json.dumps({"n": name, "z": "01.03.2024 12:00:00", "f1": 50}) for name in "ABC"
    )
    (landing_dir / "a.jsonl").write_text("\n".join(lines))
    station_grids = [
        ("A", "isles"),
        ("A", "isles"),
        ("A", "east"),
        ("B", None),
        ("B", None),
        ("B", "lake"),
    ]
    history_df = history(
        spark,
        [history_row(station=station, grid=grid) for station, grid in station_grids],
    )
    topic = site.topic(names.TELEMETRY_TOPIC)
    settings = StreamSettings.backfill(site.checkpoint("f"))
    collector_df = stream_collector_files(spark, str(landing_dir), max_files=None)
    await_all(start_failover(collector_df, topic, settings, history=history_df))
    actual = values(history_rows(topic.read(spark)), "station", "grid")
    assert actual == [("A", "isles"), ("B", "lake"), ("C", "continental_europe")]


def test_episode_is_missed_only_if_detectors_ran_without_alerting(spark):
    episodes_df = stations.find_excursions(
        readings(spark, *((1_000 * n, 50.06) for n in range(5)))
    )
    stored_alert = {
        "station": "A",
        "event_ts": at(1_000),
        "alert_type": names.CRITICAL_DEVIATION,
    }
    alert_store_df = make_df(
        spark, ALERT_DOCUMENT_SCHEMA, [stored_alert | {"detector": names.RULE_DETECTOR}]
    )
    result_df = alert_analysis.match_episodes_to_alerts(
        episodes_df, alert_store_df, log(spark, [(0, alert(3_000))])
    )
    assert values(
        result_df, "start_ts", "rule_alert_ts", "model_alert_ts", "missed"
    ) == [
        (at(0), None, None, None),
        (at(1_000), at(1_000), None, False),
        (at(2_000), None, None, True),
        (at(3_000), None, at(3_000), False),
        (at(4_000), None, None, None),
    ]


def test_lag_uses_log_end_offset_at_commit_time(spark):
    log_df = log(spark, [(0, "a"), (100, "b"), (100, "c"), (300, "d")], first_offset=10)
    offset_times = [(10, -1), (11, 100), (12, 299), (99, 400)]
    commits = [
        ("g", names.TELEMETRY_TOPIC, 0, offset, at(second))
        for offset, second in offset_times
    ]
    lag_df = offsets.compute_lag_history(
        log_df, create_local_df(spark, commits, OFFSET_COMMIT_SCHEMA)
    )
    actual = values(lag_df, "next_offset", "end_offset", "lag_offsets")
    assert actual == [(10, None, None), (11, 13, 2), (12, 13, 1), (99, 14, 0)]


def test_lower_release_threshold_merges_warnings(spark):
    frequencies = [50.03, 50.018, 50.03, 49.988, 49.97, 50.0, 50.03]
    readings_df = readings(
        spark, *((10 * step, value) for step, value in enumerate(frequencies))
    )
    actual = values(
        stations.count_hysteresis_warnings(readings_df), "release_hz", "warnings"
    )
    assert actual == [(0.005, 2), (0.01, 2), (0.015, 3), (0.02, 4)]


def test_clock_drift_is_one_ms_per_second_at_50_mhz_deviation(spark):
    three_stations = [(0, 50.05, "A"), (0, 50.05, "B"), (0, 53.0, "C")]
    drift_df = balancing.compute_clock_drift(
        levels(spark, *three_stations, (10, 50.05), (DAY, 49.85))
    )
    actual = values(drift_df, "covered_sec", "drift_sec", "total_drift_sec")
    assert actual == [
        pytest.approx((10, -0.03, -0.01)),
        pytest.approx((20, 0.02, 0.02)),
    ]


def test_reserve_activation_scales_with_deviation_between_dead_band_and_full_power(
    spark,
):
    levels_df = levels(spark, (0, 50.01), (10, 49.9), (20, 49.5), (30, 50.05))
    actual = values(
        balancing.compute_reserve_activation(levels_df),
        "feed_in_sec",
        "absorb_sec",
        "peak_share",
    )
    assert actual == [(15.0, 2.5, 1.0)]


def test_hour_change_step_compares_five_minute_windows_before_and_after(spark):
    points = [
        (-310, 51.0),
        (-300, 50.01),
        (-10, 50.03),
        (0, 49.96),
        (300, 51.0),
        (3_600, 50.0),
    ]
    steps_df = balancing.compute_hour_change_steps(levels(spark, *points))
    assert values(steps_df, "hour_start", "before_mhz", "step_mhz") == [
        (at(0), 20.0, -60.0)
    ]


def test_regular_series_interpolates_only_gaps_up_to_one_minute(spark):
    readings_df = readings(
        spark, (0, 50.0), (5, 50.0), (25, 50.5), (85.000001, 50.0), (90, 49.0)
    )
    assert values(
        stations.regular_series(readings_df), "tick_ts", "frequency_hz", "span_sec"
    ) == [
        (at(0), 50.0, 0.0),
        (at(10), 50.125, 20.0),
        (at(20), 50.375, 20.0),
        (at(90), 49.0, 0.0),
    ]
