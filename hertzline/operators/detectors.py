"""Stateless detectors based on deviation thresholds and model scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hertzline import names
from hertzline.functions.columns import fill_template
from hertzline.operators.alerts import encode_alert_message, with_envelope
from hertzline.operators.telemetry import decode_telemetry
from hertzline.schemas import ALERT_READING_SCHEMA
from hertzline.settings import DeviationSettings, ScoringSettings

# Reason templates that downstream alert consumers expect.
DEVIATION_REASON = "Deviazione alta: {deviation} Hz"
MODEL_REASON = "ML anomaly p={probability}"

# Columns of the source reading that are included in a deviation alert.
DEVIATION_READING_COLUMNS = (
    "frequency_hz",
    "deviation_hz",
    "abs_deviation_mhz",
    "phase_deg",
    "dt",
    "source_ts_raw",
    "ingest_ts",
    "d",
)

# A reading is classified as anomalous above this probability.
DECISION_THRESHOLD = 0.5


def _with_payload(alerts: DataFrame, detector: str, *reading_columns: str) -> DataFrame:
    return (
        with_envelope(alerts, detector)
        .withColumn("alert_generated_at", F.current_timestamp())
        .withColumn(
            "payload", encode_alert_message(F.struct(*reading_columns).alias("raw"))
        )
    )


def detect_deviation_alerts(
    log: DataFrame, settings: DeviationSettings = DeviationSettings()
) -> DataFrame:
    """Return an alert with a message ``payload`` per record whose deviation reaches a threshold."""
    abs_deviation = F.abs("deviation_hz")
    is_critical = abs_deviation >= settings.crit_hz
    alert_columns = {
        "alert_type": F.when(is_critical, names.CRITICAL_DEVIATION).otherwise(
            names.WARNING_DEVIATION
        ),
        "severity": F.when(is_critical, 3).otherwise(2),
        "reason": fill_template(
            DEVIATION_REASON, deviation=F.format_number("deviation_hz", 6)
        ),
    }
    alerts = (
        decode_telemetry(log)
        .filter(abs_deviation >= settings.warn_hz)
        .withColumns(alert_columns)
    )
    return _with_payload(alerts, names.DEVIATION_DETECTOR, *DEVIATION_READING_COLUMNS)


def with_model_classification(
    scored: DataFrame, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Add ``alert_type``, ``severity`` and ``reason``, which are null for normal readings."""
    probability = F.col("p_anom")
    alert_columns = {
        "alert_type": F.lit(names.MODEL_ANOMALY),
        "severity": F.when(probability >= settings.prob_crit, 3).otherwise(2),
        "reason": fill_template(
            MODEL_REASON, probability=F.format_number(probability, 3)
        ),
    }
    is_anomalous = probability > DECISION_THRESHOLD
    return scored.withColumns(
        {name: F.when(is_anomalous, value) for name, value in alert_columns.items()}
    )


def build_model_alerts(classified: DataFrame) -> DataFrame:
    """Filter ``with_model_classification`` output to anomalies and add the message ``payload``."""
    alerts = classified.filter(F.col("alert_type").isNotNull())
    return _with_payload(alerts, names.MODEL_DETECTOR, *ALERT_READING_SCHEMA.names)
