"""Test the operators that split hot keys against brute-force references on random rows."""

import random
from datetime import timedelta
from functools import partial
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from hertzline.functions.times import slot
from hertzline.operators import cooldown
from hertzline.operators.components import connected_components
from hertzline.operators.cooldown import apply_cooldown, compute_send_times
from hertzline.operators.measures import max_measure, min_measure, row_count, total
from hertzline.operators.runs import find_runs
from hertzline.operators.sequences import (
    aggregate_over_range,
    prefilter_nearby_events,
    with_bounded_window_columns,
    with_preceding,
)
from hertzline.schemas import LONG, STRING, TIMESTAMP, build_schema, create_local_df
from tests import brute_force
from tests.support import assert_same_rows, at, make_df, rows, values

pytestmark = pytest.mark.usefixtures("many_tasks")

EVENT_SCHEMA = build_schema(id=LONG, key=STRING, time=TIMESTAMP, value=LONG)


def random_events(seed, count=1_500):
    """Generate several hours of skewed events: one dense hot key and sparse keys with long gaps."""
    rng = random.Random(seed)
    return [
        {
            "id": event_id,
            "key": rng.choice(["hot"] * 30 + ["rare", ""]),
            "time": at(
                rng.randrange(-1_500, 1_500) * 10 + rng.choice([0, 0, 0, 0.000001])
            ),
            "value": rng.choice([1, 1, 1, 1, 1, 1, 2, -7, None]),
        }
        for event_id in range(count)
    ]


def sort_and_group_by_key(events):
    sorted_events = sorted(events, key=lambda event: (event["time"], event["id"]))
    return brute_force.group_rows(sorted_events, "key").values()


def make_single_key_df(spark, seconds):
    events = [
        {"id": event_id, "key": "k", "time": at(s)}
        for event_id, s in enumerate(seconds)
    ]
    return make_df(spark, EVENT_SCHEMA, events)


@pytest.mark.parametrize("chunk_times", [cooldown.CHUNK_TIMES, 9])
@pytest.mark.parametrize("cooldown_sec", [1, 10, 120, 1_000, 3_600, 9_000, 2**31 - 1])
def test_cooldown_matches_single_pass_reference(
    spark, monkeypatch, cooldown_sec, chunk_times
):
    monkeypatch.setattr(cooldown, "CHUNK_TIMES", chunk_times)
    events = random_events(cooldown_sec)
    expected = [
        {
            "key": key,
            "time": times[0],
            "raised": len(times),
            "last_raised_ts": times[-1],
        }
        for (key,), series in brute_force.group_rows(events, "key").items()
        for times in brute_force.cooldown(
            [event["time"] for event in series], cooldown_sec
        )
    ]
    sent_df = compute_send_times(
        make_df(spark, EVENT_SCHEMA, events), ["key"], "time", F.lit(cooldown_sec)
    )
    assert_same_rows(rows(sent_df), expected)


@pytest.mark.parametrize(
    ("raised", "sent"),
    [
        ([0, 100, 130, 200, 249, 250, 600, 650, 720], [0, 130, 250, 600, 720]),
        ([0, 119.999999, 120], [0, 120]),
        ([3_400, 3_420, 3_490, 3_530, 3_540, 3_650, 3_660], [3_400, 3_530, 3_650]),
    ],
)
def test_suppressed_alerts_do_not_reset_cooldown(spark, raised, sent):
    sent_df = apply_cooldown(
        make_single_key_df(spark, raised), ["key"], "time", ["id"], 120
    )
    assert values(sent_df, "time") == list(map(at, sent))


def test_timestamp_ties_send_only_first_alert_unless_cooldown_is_zero(spark):
    raised_df = make_single_key_df(spark, [5, 5, 5])
    assert values(apply_cooldown(raised_df, ["key"], "time", ["id"], 1), "id") == [0]
    assert values(apply_cooldown(raised_df, ["key"], "time", ["id"], 0), "id") == [
        0,
        1,
        2,
    ]


def test_previous_state_suppresses_alerts_before_cooldown_expiry(spark):
    last_sent_df = make_single_key_df(spark, [0]).select("key", "time")
    raised_df = make_single_key_df(spark, [-500, 0, 119, 120])
    sent_df = apply_cooldown(raised_df, ["key"], "time", ["id"], 120, last_sent_df)
    assert values(sent_df, "time") == [at(120)]


def test_batch_shorter_than_cooldown_sends_first_eligible_alert(spark):
    raised_df = make_single_key_df(spark, [125, 119, 121, 121])
    last_sent_df = make_single_key_df(spark, [0])
    sent_df = apply_cooldown(
        raised_df, ["key"], "time", ["id"], 120, last_sent_df.select("key", "time")
    )
    assert values(sent_df, "id") == [2]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by_time", [False, True])
def test_preceding_measures_accumulate_across_chunks(spark, by_time, descending):
    events, expected = random_events(1, count=400), []
    for series in sort_and_group_by_key(events):
        preceding = []
        for event in reversed(series) if descending else series:
            expected.append(
                event | {"sum": sum(preceding), "low": min(preceding, default=None)}
            )
            preceding += [] if event["value"] is None else [event["value"]]
    measures = {"sum": total("value"), "low": min_measure("value")}
    chunk = slot("time", 600) if by_time else None
    events_df = make_df(spark, EVENT_SCHEMA, events)
    add_measures = partial(
        with_preceding, events_df, ["key"], ["time", "id"], measures, chunk, descending
    )
    assert_same_rows(rows(add_measures()), expected)
    filtered_df = add_measures(keep=F.col("id") < 5)
    assert_same_rows(
        rows(filtered_df), [event for event in expected if event["id"] < 5]
    )


@pytest.mark.parametrize("reach_sec", [0, 10, 300])
def test_prefilter_retains_all_events_within_tolerance(spark, reach_sec):
    events = random_events(6)
    probes = random_events(7, count=20) + random_events(6, count=2)
    tolerance = timedelta(seconds=reach_sec)
    nearby_ids = {
        event["id"]
        for event, probe in product(events, probes)
        if event["key"] == probe["key"]
        and abs(event["time"] - probe["time"]) <= tolerance
    }
    input_dfs = make_df(spark, EVENT_SCHEMA, events), make_df(
        spark, EVENT_SCHEMA, [*probes, {"key": "hot"}]
    )
    result_ids = values(
        prefilter_nearby_events(*input_dfs, ["key"], "time", tolerance), "id"
    )
    assert nearby_ids <= set(result_ids) and len(set(result_ids)) == len(
        result_ids
    ) < len(events)


@pytest.mark.parametrize("count", [12, 600])
def test_lag_and_lead_span_chunks_of_any_size(spark, count):
    events = {
        (event["key"], event["time"]): event for event in random_events(2, count)
    }.values()
    expected = []
    for series in sort_and_group_by_key(events):
        ids = dict(enumerate(event["id"] for event in series))
        for index, event in enumerate(series):
            expected.append(
                event | {"earlier": ids.get(index - 3), "later": ids.get(index + 2)}
            )

    def build_window_columns(window):
        return {
            "earlier": F.lag("id", 3).over(window),
            "later": F.lead("id", 2).over(window),
        }

    result_df = with_bounded_window_columns(
        make_df(spark, EVENT_SCHEMA, events),
        ["key"],
        "time",
        build_window_columns,
        back=3,
        ahead=2,
    )
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize(
    ("since", "until"), [(-300, 300), (0.000001, 600), (0, 0), (-50, -10)]
)
def test_range_aggregation_matches_range_join(spark, since, until):
    events, probes = random_events(3), random_events(4, count=300)
    since, until = timedelta(seconds=since), timedelta(seconds=until)
    expected = []
    for key, time in brute_force.group_rows(probes, "key", "time"):
        key_events = (event for event in events if event["key"] == key)
        range_values = [
            event["value"]
            for event in key_events
            if since <= event["time"] - time <= until
        ]
        max_value = max(
            (value for value in range_values if value is not None), default=None
        )
        expected.append(
            {"key": key, "time": time, "count": len(range_values), "high": max_value}
        )
    rows_with_nulls = [{"key": None, "time": at(0)}, {"key": "hot", "time": None}]
    probes, events = (
        make_df(spark, EVENT_SCHEMA, records + rows_with_nulls)
        for records in (probes, events)
    )
    measures = {"count": row_count(), "high": max_measure("value")}
    result_df = aggregate_over_range(
        probes, events, ["key"], "time", since, until, measures
    )
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize("chunk_sec", [20, 600, 10**6, None])
def test_runs_are_independent_of_chunk_size(spark, chunk_sec):
    events, expected = random_events(5), []
    for series in sort_and_group_by_key(events):
        runs = [
            list(run) for _, run in groupby(series, key=lambda event: event["value"])
        ]
        for run, next_run in zip(runs, [*runs[1:], [{"id": None}]]):
            bounds = {"first_id": run[0], "last_id": run[-1], "next_id": next_run[0]}
            ids = {name: event["id"] for name, event in bounds.items()}
            expected.append({"state": run[0]["value"], "length": len(run)} | ids)
    runs_df = find_runs(
        make_df(spark, EVENT_SCHEMA, events),
        keys=["key"],
        order=["time", "id"],
        chunk=slot("time", chunk_sec) if chunk_sec else None,
        state=F.col("value"),
        measures={"length": row_count()},
        keep=F.col("length") > 1,
    )
    assert_same_rows(rows(runs_df), [run for run in expected if run["length"] > 1])


@pytest.mark.parametrize("edges_per_task", [20, 1_000])
def test_connected_components_of_long_chain_star_and_self_loop(spark, edges_per_task):
    edges = [(n, n + 1) for n in range(300)] + [
        (1_000, n) for n in range(1_001, 1_100)
    ] * 2
    edges_df = create_local_df(
        spark, [*edges, (7_000, 7_000)], build_schema(a=LONG, b=LONG)
    )
    labels_df = connected_components(edges_df, edges_per_task)
    groups = brute_force.group_rows(rows(labels_df), "component").values()
    components = sorted(sorted(row["vertex"] for row in group) for group in groups)
    assert components == [list(range(301)), list(range(1_000, 1_100))]
