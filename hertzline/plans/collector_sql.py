"""DuckDB reference SQL for the collector queries."""

from hertzline.plans.common_sql import (
    COLLECTED_CTE,
    READINGS_CTE,
    iso_time,
    number,
    seconds,
    text,
    utc,
)

COLLECTOR_LINES_LOAD = f"""
WITH {COLLECTED_CTE}
SELECT file_name, line_no,
       CASE WHEN j IS NULL THEN 'malformed' WHEN collector_hz IS NULL THEN 'no_frequency'
            ELSE 'ok' END AS status,
       {iso_time(text("ts_utc"))} AS polled_at, source_ts, station, nullif({text("d")}, '') AS d,
       {number("f_864")} AS f_864, {number("f2")} AS f2, {number("f1")} AS f1,
       {number("phase_deg")} AS phase_deg, {number("dt")} AS dt
FROM collected
"""

COLLECTOR_CROSSCHECK = f"""
WITH {COLLECTED_CTE}, {READINGS_CTE}
SELECT file_name, line_no, c.station, source_ts, collector_hz, event_ts AS history_ts,
       f AS history_hz, collector_hz - f AS difference_hz
FROM collected c
LEFT JOIN readings r ON r.station = c.station AND abs({seconds("event_ts", "source_ts")}) <= 5
WHERE c.station IS NOT NULL AND source_ts IS NOT NULL AND collector_hz IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_name, line_no ORDER BY abs({seconds("event_ts", "source_ts")}), event_ts) = 1
"""

COLLECTOR_FAILOVER_STREAM = f"""
WITH {COLLECTED_CTE}
SELECT source_ts AS event_ts, {utc("source_ts")}::DATE AS event_date,
       coalesce((SELECT grid FROM telemetry_history h
                 WHERE h.station = collected.station AND grid IS NOT NULL
                 GROUP BY grid ORDER BY count(*) DESC, grid LIMIT 1), 'continental_europe') AS grid,
       'collector' AS source, station, nullif({text("d")}, '') AS d, collector_hz AS frequency_hz,
       collector_hz - 50 AS deviation_hz, abs(deviation_hz) AS dev_abs_hz,
       abs(deviation_hz) * 1000 AS abs_deviation_mhz, {number("phase_deg")} AS phase_deg,
       {number("dt")} AS dt, {text("z")} AS source_ts_raw, {text("ts_utc")} AS ingest_ts
FROM collected WHERE station IS NOT NULL AND source_ts IS NOT NULL AND collector_hz IS NOT NULL
"""
