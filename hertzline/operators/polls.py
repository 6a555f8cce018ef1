"""Transform polled XML into readings: tag repair, parsing, frequency selection, and routing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hertzline.functions.columns import all_not_null, non_empty, with_columns_once
from hertzline.functions.markup import decode_entities, with_xml_leaves
from hertzline.functions.numbers import decimal_number, leading_decimal
from hertzline.functions.times import (
    SECONDS_PER_HOUR,
    floor_time,
    format_iso_timestamp,
    source_clock,
    utc_date,
)
from hertzline.operators.measures import row_count
from hertzline.operators.runs import find_runs
from hertzline.operators.telemetry import with_derived_columns
from hertzline.schemas import POLL_READING_SCHEMA
from hertzline.session import materialize
from hertzline.settings import IngestSettings

# Provider format: the marker a poller writes when a fetch fails, the malformed variant of the
# numbered frequency tag, that tag with its value, the fallback elements in priority order, and the
# elements for source timestamp, station, opaque field, phase and time difference.
FAILURE_MARKER = "__CURL_FAIL__"
BROKEN_TAG_PATTERN = r"<f<f_(\d+)>"
UNSIGNED_VALUE_PATTERN = r"\s*(\d+(?:\.\d+)?)\s*"
DYNAMIC_ELEMENT_PATTERN = rf"<f_(\d+)>{UNSIGNED_VALUE_PATTERN}</f_\1>"
FALLBACK_ELEMENTS = ("f2", "f1", "f0")
DETAIL_ELEMENTS = ("z", "n", "d", "p", "dt")
ROOT_ELEMENT = "r"

# Dead-letter queue (DLQ) reasons and their tags.
FETCH_FAIL = "fetch_fail"
XML_PARSE_FAIL = "xml_parse_fail"
MISSING_FREQUENCY = "missing_frequency"
DLQ_TAGS = {
    FETCH_FAIL: FETCH_FAIL,
    XML_PARSE_FAIL: "parse_fail",
    MISSING_FREQUENCY: MISSING_FREQUENCY,
}


def has_failure_marker(message: Column) -> Column:
    """Return whether any line starts with the failure marker, which may follow a partial download."""
    return message.startswith(FAILURE_MARKER) | message.contains(f"\n{FAILURE_MARKER}")


def is_failed_fetch(message: Column) -> Column:
    """Return whether a poll's message is null, empty or marked as failed."""
    return message.isNull() | (message == "") | has_failure_marker(message)


def repair_tags(message: Column) -> Column:
    """Repair all malformed opening frequency tags in the message."""
    repaired = F.regexp_replace(message, BROKEN_TAG_PATTERN, "<f_$1>")
    return F.when(message.contains("<f<"), repaired).otherwise(message)


def parse_polls(polls_df: DataFrame) -> DataFrame:
    """Parse each poll's message into columns, setting ``dlq_reason`` if it yields no reading.

    For successful fetches, malformed tags in ``message`` are fixed and ``repaired`` flags whether
    there were any. All three ingest outputs are projections of the result, so a poll is parsed once.
    """
    message = F.col("message")
    is_failed = is_failed_fetch(F.col("message"))
    polls_df = with_columns_once(
        polls_df, {"fetched": F.when(~is_failed, repair_tags(message))}
    )
    polls_df = with_xml_leaves(
        polls_df, "fetched", ROOT_ELEMENT, [*DETAIL_ELEMENTS, *FALLBACK_ELEMENTS]
    )
    dynamic_hz = non_empty(
        F.regexp_extract("fetched", DYNAMIC_ELEMENT_PATTERN, 2)
    ).cast("double")
    polls_df = with_columns_once(polls_df, {"f_dyn": dynamic_hz})
    fallbacks = {name: decimal_number(f"leaves.{name}") for name in FALLBACK_ELEMENTS}
    polls_df = with_columns_once(
        polls_df, {"frequency_hz": F.coalesce("f_dyn", *fallbacks.values())}
    )
    return polls_df.withColumns(
        {
            "dlq_reason": F.when(F.col("fetched").isNull(), FETCH_FAIL)
            .when(F.col("leaves").isNull(), XML_PARSE_FAIL)
            .when(F.col("frequency_hz").isNull(), MISSING_FREQUENCY),
            "message": F.coalesce("fetched", message),
            "repaired": F.col("fetched") != message,
            **fallbacks,
            "event_ts": F.coalesce(source_clock("leaves.z"), "polled_at"),
            "source_ts_raw": non_empty("leaves.z"),
            "station": non_empty("leaves.n"),
            "d": non_empty("leaves.d"),
            "phase_deg": decimal_number("leaves.p"),
            "dt": leading_decimal(non_empty("leaves.dt")),
        }
    ).drop("fetched", "leaves")


def _accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("dlq_reason").isNull())


def _dynamic_code() -> Column:
    return F.when(
        F.col("f_dyn").isNotNull(),
        F.regexp_extract("message", DYNAMIC_ELEMENT_PATTERN, 1),
    )


def extract_poll_readings(
    parsed_df: DataFrame, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Return one reading per valid poll: ``poll_id``, ``polled_at`` and the history columns."""
    return (
        with_derived_columns(_accepted(parsed_df), settings.nominal_hz)
        .withColumn("grid", F.lit(settings.grid))
        .withColumn("ingest_ts", format_iso_timestamp("polled_at", fraction_digits=3))
        .select(*POLL_READING_SCHEMA.names)
    )


def build_raw_records(parsed_df: DataFrame) -> DataFrame:
    """Build audit records with each valid poll's repaired message and all candidate frequencies."""
    return _accepted(parsed_df).select(
        "poll_id",
        F.col("polled_at").alias("ingest_ts"),
        "source",
        F.col("message").alias("original"),
        _dynamic_code().alias("f_dyn_code"),
        "f_dyn",
        *FALLBACK_ELEMENTS,
        "frequency_hz",
    )


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return failed polls with their DLQ reason and full message, for inspection and replay."""
    reason = F.col("dlq_reason")
    tags = F.map_from_arrays(F.lit(list(DLQ_TAGS)), F.lit(list(DLQ_TAGS.values())))
    return parsed_df.filter(reason.isNotNull()).select(
        "poll_id",
        "dlq_reason",
        tags[reason].alias("tag"),
        "message",
        "source",
        F.col("polled_at").alias("ingest_ts"),
        "event_ts",
    )


def recover_readings(dlq_df: DataFrame) -> DataFrame:
    """Recover readings from DLQ records whose malformed message still has a station and frequency."""

    def extract_first_match(pattern: str, group: int = 1) -> Column:
        return non_empty(F.regexp_extract("message", pattern, group))

    def extract_element_text(name: str) -> Column:
        return extract_first_match(f"<{name}>([^<]+)</{name}>")

    frequency = F.coalesce(
        extract_first_match(DYNAMIC_ELEMENT_PATTERN, group=2),
        *(
            extract_first_match(f"<{name}>{UNSIGNED_VALUE_PATTERN}</{name}>")
            for name in FALLBACK_ELEMENTS
        ),
    )
    malformed_df = dlq_df.filter(F.col("dlq_reason").isin(FETCH_FAIL, XML_PARSE_FAIL))
    return (
        with_columns_once(malformed_df, {"message": repair_tags(F.col("message"))})
        .select(
            "poll_id",
            "dlq_reason",
            decode_entities(extract_element_text("n")).alias("station"),
            F.coalesce(source_clock(extract_element_text("z")), "ingest_ts").alias(
                "event_ts"
            ),
            frequency.try_cast("double").alias("frequency_hz"),
        )
        .filter(all_not_null("station", "frequency_hz"))
    )


def find_outages(polls_df: DataFrame) -> DataFrame:
    """Find runs of consecutive failed fetches per poller, with the time of the next poll."""
    is_failed = is_failed_fetch(F.col("message")).alias("failed")
    runs_df = find_runs(
        polls_df.select("poller", "polled_at", "poll_id", is_failed),
        keys=["poller"],
        order=["polled_at", "poll_id"],
        state=F.col("failed"),
        measures={"failed_polls": row_count()},
        keep=F.col("state"),
    )
    return runs_df.select(
        "first_poll_id",
        "poller",
        F.col("first_polled_at").alias("started_at"),
        F.col("last_polled_at").alias("last_failed_at"),
        "failed_polls",
        F.col("next_polled_at").alias("recovered_at"),
    )


def find_stale_feeds(parsed_df: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find runs of valid polls in which a source returned the same raw timestamp for a station."""
    valid_df = _accepted(parsed_df).select(
        "source", "station", "polled_at", "poll_id", "source_ts_raw"
    )
    runs_df = find_runs(
        materialize(valid_df, "served").filter(
            all_not_null("station", "source_ts_raw")
        ),
        keys=["source", "station"],
        order=["polled_at", "poll_id"],
        state=F.col("source_ts_raw"),
        measures={"polls": row_count()},
        keep=F.col("polls") >= min_polls,
    )
    return runs_df.select(
        "first_poll_id",
        "source",
        "station",
        F.col("state").alias("source_ts_raw"),
        "polls",
        "first_polled_at",
        "last_polled_at",
        F.col("next_polled_at").alias("resumed_at"),
    )


def summarize_element_usage(parsed_df: DataFrame) -> DataFrame:
    """Count valid and repaired polls per day, source and element that supplied the frequency."""
    element = F.coalesce(
        F.concat(F.lit("f_"), _dynamic_code()),
        *(F.when(F.col(name).isNotNull(), name) for name in FALLBACK_ELEMENTS),
    )
    total_polls = F.sum("polls").over(Window.partitionBy("poll_date", "source"))
    return (
        _accepted(parsed_df)
        .groupBy(
            utc_date("polled_at").alias("poll_date"), "source", element.alias("element")
        )
        .agg(
            F.count("*").alias("polls"),
            F.count_if("repaired").alias("repaired"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
        .withColumn("share", F.col("polls") / total_polls)
    )


def compute_hourly_health(parsed_df: DataFrame) -> DataFrame:
    """Count polls by outcome per source and hour. Also supports streaming DataFrames."""
    reason = F.col("dlq_reason")
    return (
        parsed_df.groupBy(
            "source", floor_time("polled_at", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("polls"),
            F.count_if(reason.isNull()).alias("good"),
            *(F.count_if(reason == outcome).alias(outcome) for outcome in DLQ_TAGS),
        )
        .withColumn("failure_share", (F.col("polls") - F.col("good")) / F.col("polls"))
    )
