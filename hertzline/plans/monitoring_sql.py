"""DuckDB SQL queries that compute the final contents of the live monitoring tables."""

from hertzline.plans.common_sql import ALERTS_CTE, TELEMETRY_CTE, cut, seconds, text

FREQUENCY_WINDOWS_STREAM = f"""
WITH {TELEMETRY_CTE},
spread AS (
    SELECT *, unnest(range(5)) AS back FROM telemetry
    WHERE event_ts IS NOT NULL AND frequency_hz BETWEEN 45 AND 55)
SELECT coalesce(grid, 'unknown') AS grid,
       {cut("minute", "event_ts")} - to_minutes(back) AS window_start, count(*) AS records,
       min(frequency_hz) AS min_hz, max(frequency_hz) AS max_hz, avg(frequency_hz) AS mean_hz,
       count(*) FILTER (frequency_hz < 49.9 OR frequency_hz > 50.1) AS out_of_band,
       count(*) FILTER ({seconds("event_ts", "appended_at")} > 60) AS stale
FROM spread GROUP BY 1, 2
"""

STATION_STATUS_STREAM = f"""
WITH {TELEMETRY_CTE}
SELECT station, grid, event_ts, frequency_hz,
       CASE WHEN frequency_hz < 45 OR frequency_hz > 55 THEN 'implausible'
            WHEN frequency_hz < 49.9 OR frequency_hz > 50.1 THEN 'out_of_band'
            WHEN abs(frequency_hz - 50) >= 0.05 THEN 'critical'
            WHEN abs(frequency_hz - 50) >= 0.02 THEN 'warning' ELSE 'normal' END AS state,
       count(*) OVER w AS records, max(appended_at) OVER w AS last_appended_at
FROM telemetry WHERE station IS NOT NULL AND event_ts IS NOT NULL AND frequency_hz IS NOT NULL
WINDOW w AS (PARTITION BY station)
QUALIFY row_number() OVER (
    w ORDER BY event_ts DESC, appended_at DESC, partition_no DESC, offset_no DESC) = 1
"""

STATION_SILENCE_STREAM = f"""
WITH {TELEMETRY_CTE},
heard AS (
    SELECT DISTINCT coalesce({text("n")}, {text("station")}) AS station,
           appended_at AS last_heard_at, max(appended_at) OVER () AS stream_end
    FROM records)
SELECT station, last_heard_at,
       lead(last_heard_at) OVER (PARTITION BY station ORDER BY last_heard_at) AS resumed_at,
       {seconds("last_heard_at", "coalesce(resumed_at, stream_end)")} AS silent_sec
FROM heard WHERE station IS NOT NULL QUALIFY silent_sec > 60
"""

ALERT_INCIDENTS_STREAM = f"""
WITH {ALERTS_CTE},
marked AS (
    SELECT *, coalesce({seconds("lag(event_ts) OVER w", "event_ts")} > 300, true) AS opens
    FROM alerts WHERE station IS NOT NULL AND event_ts IS NOT NULL
    WINDOW w AS (PARTITION BY station ORDER BY event_ts)),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY station ORDER BY event_ts) AS incident
    FROM marked)
SELECT station, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS alerts,
       count(DISTINCT detector) AS detectors, max(severity) AS max_severity
FROM numbered GROUP BY station, incident
"""

ALERT_CONFIRMATION_STREAM = f"""
WITH {ALERTS_CTE}
SELECT r.partition_no, r.offset_no, r.station, r.alert_type, r.event_ts,
       count(m.doc_id) AS confirmations, max(m.p_anom) AS max_p_anom
FROM alerts r LEFT JOIN alerts m
    ON m.topic = 'frequency.ml-alerts' AND m.station = r.station
    AND abs({seconds("m.event_ts", "r.event_ts")}) <= 60
WHERE r.topic = 'frequency.alerts' AND starts_with(r.alert_type, 'FREQ_')
  AND r.station IS NOT NULL AND r.event_ts IS NOT NULL
GROUP BY ALL
"""
