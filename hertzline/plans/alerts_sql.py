"""DuckDB reference SQL for the alert queries."""

from hertzline.plans.common_sql import (
    ALERTS_CTE,
    EVENT_DATE,
    POSITIONS_CTE,
    READINGS_CTE,
    cut,
    number,
    seconds,
    text,
)
from hertzline.plans.frequency_sql import EXCURSION_EPISODES

INDEX_ML_ALERTS_STREAM = f"""
WITH {ALERTS_CTE},
accepted AS (
    SELECT doc_id, event_ts, alert_generated_at, event_type, detector, alert_type, reason,
           severity, grid, station, source, {number("raw/frequency_hz")} AS frequency_hz, p_anom
    FROM alerts
    WHERE topic = 'frequency.ml-alerts' AND j IS NOT NULL
      AND (event_ts IS NOT NULL OR {text("@timestamp")} IS NULL)
      AND (alert_generated_at IS NOT NULL OR {text("alert_generated_at")} IS NULL)
      AND (severity IS NOT NULL OR {text("severity")} IS NULL))
SELECT * FROM accepted
UNION ALL
SELECT * EXCLUDE (raw), raw.frequency_hz, raw.p_anom
FROM alert_index WHERE doc_id NOT IN (SELECT doc_id FROM accepted)
"""

ALERTS_UNIFIED = f"""
WITH {ALERTS_CTE}
SELECT topic, partition_no, offset_no, event_ts, alert_generated_at, detector, alert_type, reason,
       severity, grid, station, source,
       coalesce({number("frequency_hz")}, {number("raw/frequency_hz")}) AS frequency_hz,
       coalesce({number("deviation_hz")}, {number("raw/deviation_hz")}) AS deviation_hz,
       {number("age_sec")} AS age_sec, p_anom
FROM alerts WHERE j IS NOT NULL
"""

ALERT_INDEX_DEDUP = """
SELECT doc_id, detector, alert_type, station, event_ts, alert_generated_at, severity,
       count(*) OVER alert AS copies
FROM alert_index
WINDOW alert AS (
    PARTITION BY detector, alert_type, station, event_ts, raw.ingest_ts,
                 CASE WHEN event_ts IS NULL THEN doc_id END)
QUALIFY row_number() OVER (alert ORDER BY alert_generated_at NULLS LAST, doc_id) = 1
"""

INDEX_RECONCILIATION = f"""
WITH {ALERTS_CTE}, {POSITIONS_CTE}
SELECT a.doc_id, appended_at,
       CASE WHEN j IS NULL THEN 'unreadable'
            WHEN i.doc_id IS NULL AND offset_no < next_offset THEN 'lost'
            WHEN i.doc_id IS NULL THEN 'pending'
            WHEN i.event_ts IS DISTINCT FROM a.event_ts OR i.station IS DISTINCT FROM a.station
              OR i.severity IS DISTINCT FROM a.severity OR i.reason IS DISTINCT FROM a.reason
            THEN 'differs' ELSE 'same' END AS status
FROM alerts a LEFT JOIN alert_index i ON i.doc_id = a.doc_id
LEFT JOIN (FROM positions WHERE group_id = 'frequency-ml-indexer') USING (topic, partition_no)
WHERE topic = 'frequency.ml-alerts'
"""

ALERT_COUNTS_HOURLY = f"""
SELECT {cut("hour", "event_ts")} AS hour_start, grid, detector, alert_type, severity,
       count(*) AS alerts, count(DISTINCT station) AS stations,
       max(abs(raw.deviation_hz)) FILTER (isfinite(raw.deviation_hz)) AS max_abs_deviation_hz
FROM alert_index GROUP BY ALL
"""

TOP_ALERTING_STATIONS = """
WITH per_type AS (
    SELECT grid, station, alert_type, count(*) AS n, max(event_ts) AS last_ts FROM alert_index
    WHERE severity >= 3 AND grid IS NOT NULL AND station IS NOT NULL AND alert_type IS NOT NULL
    GROUP BY ALL)
SELECT grid, station,
       row_number() OVER (PARTITION BY grid ORDER BY sum(n) DESC, station)::INTEGER AS place,
       sum(n)::BIGINT AS alerts, sum(n) / sum(sum(n)) OVER (PARTITION BY grid) AS share,
       first(alert_type ORDER BY n DESC, alert_type) AS top_alert_type,
       max(last_ts) AS last_alert_ts
FROM per_type GROUP BY grid, station QUALIFY place <= 10
"""

ALERT_SEARCH = r"""
SELECT doc_id, event_ts, station, alert_type, severity, reason FROM alert_index
WHERE severity >= 2
  AND list_has_all(regexp_extract_all(lower(reason), '[\p{L}\p{N}]+'), ['critical', 'deviation'])
"""

DETECTOR_AGREEMENT = f"""
WITH {ALERTS_CTE},
flagged AS (
    SELECT {EVENT_DATE} AS event_date, bool_or(detector = 'python_rules') AS by_rules,
           bool_or(detector = 'spark_rules') AS by_stateless,
           bool_or(detector = 'spark_ml') AS by_model
    FROM alerts
    WHERE station IS NOT NULL AND event_ts IS NOT NULL AND starts_with(alert_type, 'FREQ_')
      AND detector IN ('python_rules', 'spark_rules', 'spark_ml')
    GROUP BY station, event_ts)
SELECT *, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM flagged GROUP BY event_date, by_rules, by_stateless, by_model
"""

ALERT_CONTEXT = f"""
WITH {READINGS_CTE}
SELECT doc_id, a.station, a.event_ts, count(r.f) AS readings, min(r.f) AS min_hz,
       max(r.f) AS max_hz,
       (SELECT min(n.event_ts) FROM readings n
        WHERE n.station = a.station AND n.event_ts > a.event_ts AND abs(n.f - 50) < 0.02)
           AS recovered_ts
FROM alert_index a
LEFT JOIN readings r ON r.station = a.station AND abs({seconds("r.event_ts", "a.event_ts")}) <= 300
WHERE severity >= 4 GROUP BY doc_id, a.station, a.event_ts
"""

ALERT_ESCALATIONS = f"""
WITH ruled AS (
    SELECT DISTINCT station, event_ts, alert_type FROM alert_index
    WHERE detector = 'python_rules' AND station IS NOT NULL AND event_ts IS NOT NULL),
leads AS (
    SELECT w.station, min({seconds("w.event_ts", "c.event_ts")}) AS lead_sec
    FROM ruled w LEFT JOIN ruled c
        ON c.station = w.station AND c.alert_type IN ('FREQ_DEVIATION_CRIT', 'FREQ_OUT_OF_BAND')
        AND c.event_ts > w.event_ts AND {seconds("w.event_ts", "c.event_ts")} <= 600
    WHERE w.alert_type = 'FREQ_DEVIATION_WARN' GROUP BY w.station, w.event_ts)
SELECT station, count(*) AS warnings, count(lead_sec) AS escalated,
       count(lead_sec) / count(*) AS escalation_share, avg(lead_sec) AS mean_lead_sec
FROM leads GROUP BY station
"""

EXCURSION_DETECTIONS = f"""
WITH {ALERTS_CTE},
raised AS (
    FROM (SELECT station, event_ts, detector, alert_type FROM alert_index
          UNION SELECT station, event_ts, detector, alert_type FROM alerts)
    WHERE starts_with(alert_type, 'FREQ_') AND detector IN ('python_rules', 'spark_ml')
        AND station IS NOT NULL)
SELECT e.station, start_ts, end_ts, readings,
       min(a.event_ts) FILTER (detector = 'python_rules') AS rule_alert_ts,
       min(a.event_ts) FILTER (detector = 'spark_ml') AS model_alert_ts,
       CASE WHEN end_ts >= (SELECT min(event_ts) FROM raised)
             AND start_ts <= (SELECT max(event_ts) FROM raised)
            THEN count(a.event_ts) = 0 END AS missed
FROM ({EXCURSION_EPISODES}) e
LEFT JOIN raised a ON a.station = e.station AND a.event_ts BETWEEN start_ts AND end_ts
GROUP BY e.station, start_ts, end_ts, readings
"""
