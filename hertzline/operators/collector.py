"""Build and parse the standalone collector's JSON lines, and reconcile them with the history."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.functions import payloads
from hertzline.functions.columns import all_not_null, non_empty
from hertzline.functions.markup import with_xml_leaves
from hertzline.functions.numbers import strict_decimal
from hertzline.functions.times import (
    format_iso_timestamp,
    seconds_between,
    source_clock,
)
from hertzline.operators.joins import join_lookup
from hertzline.operators.measures import max_measure, min_measure, row_count
from hertzline.operators.polls import ROOT_ELEMENT, has_failure_marker
from hertzline.operators.readings import POLL_SEC, is_plausible
from hertzline.operators.sequences import (
    aggregate_over_range,
    prefilter_nearby_events,
    with_preceding,
)
from hertzline.operators.telemetry import with_derived_columns
from hertzline.schemas import (
    COLLECTOR_MESSAGE_SCHEMA,
    HISTORY_SCHEMA,
    conform_to_schema,
)
from hertzline.session import materialize, spread

# The collector handles only one numbered tag. The mappings below go from JSON field to XML element.
BROKEN_TAG, MENDED_TAG = "<f<f_864>", "<f_864>"
TEXT_FIELDS = {"z": "z", "n": "n", "d": "d"}
NUMBER_FIELDS = {"f1": "f1", "f2": "f2", "phase_deg": "p", "dt": "dt", "f_864": "f_864"}
FREQUENCY_COLUMNS = ("f_864", "f2", "f1")

MALFORMED = "malformed"
GAP_TOLERANCE = timedelta(seconds=POLL_SEC)
TYPED_COLUMNS = [
    "polled_at",
    "source_ts",
    "station",
    "d",
    *FREQUENCY_COLUMNS,
    "phase_deg",
    "dt",
]

_COLUMNS = {
    **payloads.fields_from_schema(COLLECTOR_MESSAGE_SCHEMA),
    "polled_at": payloads.time_field("ts_utc"),
    "source_ts": payloads.text_field("z", source_clock),
    "station": payloads.text_field("n", non_empty),
    "d": payloads.text_field("d", non_empty),
}


def build_json_lines(polls: DataFrame) -> DataFrame:
    """Build the fields and ``json_line`` for each successfully fetched poll, even if it is malformed."""
    successful_polls = polls.filter(~has_failure_marker(F.col("message"))).withColumn(
        "message", F.replace("message", F.lit(BROKEN_TAG), F.lit(MENDED_TAG))
    )
    elements = [*TEXT_FIELDS.values(), *NUMBER_FIELDS.values()]
    fields = {
        "ts_utc": format_iso_timestamp("polled_at", fraction_digits=0),
        **{
            name: F.coalesce(f"leaves.{leaf}", F.lit(""))
            for name, leaf in TEXT_FIELDS.items()
        },
        **{
            name: strict_decimal(f"leaves.{leaf}")
            for name, leaf in NUMBER_FIELDS.items()
        },
    }
    return (
        with_xml_leaves(successful_polls, "message", ROOT_ELEMENT, elements)
        .withColumns(fields)
        .select(
            "poll_id",
            *fields,
            payloads.encode(*COLLECTOR_MESSAGE_SCHEMA.names).alias("json_line"),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields, the preferred ``frequency_hz`` and a ``status`` to each line."""
    frequency = F.coalesce(*FREQUENCY_COLUMNS)
    status = (
        F.when(~F.col("is_object"), MALFORMED)
        .when(frequency.isNull(), "no_frequency")
        .otherwise("ok")
    )
    decoded = payloads.parse_json_fields(lines, "line_text", _COLUMNS)
    return decoded.withColumns({"status": status, "frequency_hz": frequency}).drop(
        "is_object"
    )


def extract_valid_readings(lines: DataFrame) -> DataFrame:
    """Return parsed lines that have a station, timestamp and frequency, using history column names."""
    return (
        parse_lines(lines)
        .filter(all_not_null("station", "source_ts", "frequency_hz"))
        .withColumnsRenamed(
            {"source_ts": "event_ts", "z": "source_ts_raw", "ts_utc": "ingest_ts"}
        )
    )


def deduplicate_readings(lines: DataFrame) -> DataFrame:
    """Keep the first valid line per station and timestamp, conformed to the history schema."""
    values = F.struct(
        "frequency_hz", "phase_deg", "dt", "d", "source_ts_raw", "ingest_ts"
    )
    deduplicated = (
        extract_valid_readings(spread(lines))
        .groupBy("station", "event_ts")
        .agg(F.min_by(values, F.struct("file_name", "line_no")).alias("line"))
        .select("station", "event_ts", "line.*")
    )
    return conform_to_schema(with_derived_columns(deduplicated), HISTORY_SCHEMA)


def filter_to_history_gaps(
    readings: DataFrame, history: DataFrame, tolerance: timedelta = GAP_TOLERANCE
) -> DataFrame:
    """Keep readings that have no history row for the same station within ``tolerance``."""
    nearby_history = prefilter_nearby_events(
        history, readings, ["station"], "event_ts", tolerance
    )
    history_counts = aggregate_over_range(
        readings,
        nearby_history,
        ["station"],
        "event_ts",
        -tolerance,
        tolerance,
        {"archived": row_count()},
    )
    gaps = history_counts.filter(F.col("archived") == 0)
    return readings.join(gaps, ["station", "event_ts"], "left_semi")


def match_nearest_history(
    lines: DataFrame, history: DataFrame, tolerance_sec: int = 5
) -> DataFrame:
    """As-of join each collector reading to the nearest history reading. Ties go to the earlier one."""
    collector_readings = extract_valid_readings(spread(lines)).select(
        "file_name",
        "line_no",
        "station",
        "event_ts",
        F.col("frequency_hz").alias("collector_hz"),
    )
    collector_readings = materialize(collector_readings, "collected")
    plausible_history = history.filter(is_plausible(F.col("frequency_hz")))
    tolerance = timedelta(seconds=tolerance_sec)
    nearby_history = prefilter_nearby_events(
        plausible_history, collector_readings, ["station"], "event_ts", tolerance
    )
    timeline = (
        collector_readings.select("station", "event_ts", F.lit(True).alias("asked"))
        .unionByName(nearby_history.select("station", "event_ts", "frequency_hz"), True)
        .filter(all_not_null("station", "event_ts"))
        .groupBy("station", "event_ts")
        .agg(F.max("asked").alias("asked"), F.max("frequency_hz").alias("frequency_hz"))
    )
    reading = F.when(
        F.col("frequency_hz").isNotNull(), F.struct("event_ts", "frequency_hz")
    )
    with_preceding_by_station = partial(
        with_preceding, keys=["station"], order=["event_ts"]
    )
    timeline = with_preceding_by_station(
        timeline.withColumn("own", reading), measures={"before": max_measure("own")}
    )
    timeline = with_preceding_by_station(
        timeline, measures={"after": min_measure("own")}, descending=True
    )

    def build_candidate(reading_column: str) -> Column:
        distance = F.abs(seconds_between(f"{reading_column}.event_ts", "event_ts"))
        candidate = F.struct(
            distance.alias("distance"), F.col(reading_column).alias("reading")
        )
        return F.when(distance <= tolerance_sec, candidate)

    nearest = F.least(*map(build_candidate, ["own", "before", "after"]))["reading"]
    matches = timeline.filter("asked").select(
        "station",
        "event_ts",
        nearest["event_ts"].alias("history_ts"),
        nearest["frequency_hz"].alias("history_hz"),
    )
    return (
        join_lookup(collector_readings, matches, ["station", "event_ts"])
        .withColumnRenamed("event_ts", "source_ts")
        .withColumn("difference_hz", F.col("collector_hz") - F.col("history_hz"))
    )
