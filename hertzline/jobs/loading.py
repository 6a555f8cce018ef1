"""Jobs that load stored messages into files and typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hertzline.operators import alert_store, alerts, collector, polls, telemetry
from hertzline.schemas import LOG_POSITION_KEYS
from hertzline.session import cached, materialize, spread
from hertzline.sources.folders import Folder, new_commit_id
from hertzline.sources.tables import AppendTable, SnapshotTable


def store_dead_letters(polls_df: DataFrame, table: AppendTable) -> None:
    """Append the polls that yield no reading to a dead-letter table."""
    table.append(
        polls.dead_letters(polls.parse_polls(spread(polls_df))), new_commit_id("load")
    )


def store_raw_records(polls_df: DataFrame, table: AppendTable) -> None:
    """Append the repaired text and candidate frequencies of valid polls to a raw table."""
    table.append(
        polls.build_raw_records(polls.parse_polls(spread(polls_df))),
        new_commit_id("load"),
    )


def recover_dead_letters(dead_letters_df: DataFrame, path: str) -> DataFrame:
    """Write the readings recoverable from dead letters to a separate table and return it."""
    return SnapshotTable(path).replace(polls.recover_readings(dead_letters_df))


def write_collector_lines(polls_df: DataFrame, folder: str) -> DataFrame:
    """Append the polls to a folder as JSON Lines files and return the underlying rows."""
    lines_df = materialize(collector.build_json_lines(spread(polls_df)), "lines")
    root = Folder(polls_df.sparkSession, folder)
    root.stage(lines_df.select("json_line").write.text).move_to(
        root / new_commit_id("lines")
    )
    return lines_df


def load_collector_lines(
    lines_df: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Write parseable lines to a typed table, quarantine the rest, and return the union of both."""
    metadata_cols = ["file_name", "line_no", "status"]
    is_malformed = F.col("status") == collector.MALFORMED
    with cached(collector.parse_lines(spread(lines_df))) as parsed_df:
        valid_df = parsed_df.filter(~is_malformed).select(
            *metadata_cols, *collector.TYPED_COLUMNS
        )
        typed_df = SnapshotTable(path).replace(valid_df)
        malformed_df = parsed_df.filter(is_malformed).select(
            *metadata_cols, "line_text"
        )
        quarantine_df = SnapshotTable(quarantine_path).replace(malformed_df)
    return typed_df.unionByName(
        quarantine_df.select(*metadata_cols), allowMissingColumns=True
    )


def quarantine_telemetry(log_df: DataFrame, path: str) -> DataFrame:
    """Write records that the typed jobs cannot fully use to a quarantine table and return it."""
    return SnapshotTable(path).replace(
        telemetry.select_quarantined_records(
            telemetry.validate_telemetry(spread(log_df))
        )
    )


def unify_alerts(log_df: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write all detectors' alerts to one typed table and return it. Quarantine malformed ones."""
    with cached(alerts.normalize_alerts(spread(log_df))) as alerts_df:
        malformed_df = alerts_df.filter(~F.col("is_object")).select(
            *LOG_POSITION_KEYS, "payload"
        )
        SnapshotTable(quarantine_path).replace(malformed_df)
        return SnapshotTable(path).replace(
            alerts_df.filter("is_object").drop("is_object", "payload")
        )


def deduplicate_alert_store(documents_df: DataFrame, path: str) -> DataFrame:
    """Remove duplicate alert documents caused by replays, then write and return the result."""
    return SnapshotTable(path).replace(alert_store.without_copies(documents_df))
