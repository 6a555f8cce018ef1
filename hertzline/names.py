"""Names that appear on the wire: topics, consumer groups, detectors and alert types."""

RAW_TOPIC = "frequency.raw"
DEAD_LETTER_TOPIC = "frequency.dlq"
TELEMETRY_TOPIC = "frequency.telemetry"
CLEAN_TELEMETRY_TOPIC = "frequency.telemetry-clean"
RULE_ALERT_TOPIC = "frequency.alerts"
DEVIATION_ALERT_TOPIC = "frequency.spark-alerts"
MODEL_ALERT_TOPIC = "frequency.ml-alerts"
ALERT_TOPICS = (RULE_ALERT_TOPIC, DEVIATION_ALERT_TOPIC, MODEL_ALERT_TOPIC)

RULE_DETECTOR_GROUP = "frequency-alert-engine"
INDEXER_GROUP = "frequency-ml-indexer"

TELEMETRY_STREAM = "telemetry"
TELEMETRY_EVENT = "grid_frequency"
ALERT_EVENT = "grid_alert"

RULE_DETECTOR = "python_rules"
DEVIATION_DETECTOR = "spark_rules"
MODEL_DETECTOR = "spark_ml"

MISSING_FIELD = "DATA_MISSING_FIELD"
BAD_TYPE = "DATA_BAD_TYPE"
HARD_OUTLIER = "FREQ_OUTLIER_HARD"
OUT_OF_BAND = "FREQ_OUT_OF_BAND"
CRITICAL_DEVIATION = "FREQ_DEVIATION_CRIT"
WARNING_DEVIATION = "FREQ_DEVIATION_WARN"
STALE_EVENT = "STALE_EVENT"
MODEL_ANOMALY = "FREQ_ANOMALY_ML"
FREQUENCY_ALERT_PREFIX = "FREQ_"

# Placeholder for a missing station or grid.
UNKNOWN = "unknown"
