"""DuckDB reference SQL for the archive queries."""

from hertzline.plans.common_sql import (
    COLLECTED_CTE,
    EVENT_DATE,
    READINGS_CTE,
    TELEMETRY_CTE,
    iso_time,
    number,
    seconds,
    text,
    utc,
)

_ARCHIVE_ROWS = f"""
SELECT event_ts, {EVENT_DATE} AS event_date, grid, source, station, d, frequency_hz, deviation_hz,
       abs(deviation_hz) AS dev_abs_hz, abs_deviation_mhz, phase_deg, dt, source_ts_raw, ingest_ts
FROM telemetry t WHERE deviation_hz IS NOT NULL"""

ARCHIVE_HISTORY_STREAM = f"WITH {TELEMETRY_CTE} {_ARCHIVE_ROWS}"

HISTORY_RANGE_READ = """
SELECT * FROM telemetry_history
WHERE event_ts >= TIMESTAMPTZ '2024-02-28 06:00:00Z'
  AND event_ts < TIMESTAMPTZ '2024-03-01 18:00:00Z'
  AND event_date BETWEEN DATE '2024-02-28' AND DATE '2024-03-01'
"""

HISTORY_MERGE_TOPIC = f"""
WITH {TELEMETRY_CTE},
added AS (
    {_ARCHIVE_ROWS} AND NOT EXISTS (
        SELECT 1 FROM telemetry_history h
        WHERE h.station IS NOT DISTINCT FROM t.station
          AND h.event_ts IS NOT DISTINCT FROM t.event_ts
          AND h.ingest_ts IS NOT DISTINCT FROM t.ingest_ts)
    QUALIFY row_number() OVER (
        PARTITION BY station, event_ts, ingest_ts
        ORDER BY appended_at, partition_no, offset_no) = 1)
SELECT *, 'history' AS origin FROM telemetry_history UNION ALL SELECT *, 'topic' FROM added
"""

HISTORY_FILL_FROM_COLLECTOR = f"""
WITH {COLLECTED_CTE}
SELECT station, source_ts AS event_ts, {utc("source_ts")}::DATE AS event_date,
       collector_hz AS frequency_hz, collector_hz - 50 AS deviation_hz,
       {number("phase_deg")} AS phase_deg, {number("dt")} AS dt, {text("ts_utc")} AS ingest_ts
FROM collected c
WHERE station IS NOT NULL AND source_ts IS NOT NULL AND collector_hz IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM telemetry_history h
      WHERE h.station = c.station AND abs({seconds("h.event_ts", "c.source_ts")}) <= 10)
QUALIFY row_number() OVER (PARTITION BY station, source_ts ORDER BY file_name, line_no) = 1
"""

HISTORY_QUALITY_DAILY = f"""
WITH checked AS (
    SELECT *, h AS whole_row, {seconds("event_ts", iso_time("ingest_ts"))} AS lag,
           isfinite(frequency_hz) AND isfinite(deviation_hz) AS comparable
    FROM telemetry_history h)
SELECT event_date, source, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated,
       count(*) FILTER (event_ts IS NULL OR station IS NULL
           OR (comparable AND isfinite(phase_deg) AND isfinite(dt)) IS NOT TRUE) AS incomplete,
       count(*) FILTER (isfinite(frequency_hz) AND frequency_hz NOT BETWEEN 45 AND 55)
           AS implausible,
       count(*) FILTER (comparable AND abs(frequency_hz - 50 - deviation_hz) > 1e-6)
           AS inconsistent,
       count(*) FILTER (lag > 60) AS stale, count(*) FILTER (lag < -60) AS clock_ahead
FROM checked GROUP BY event_date, source
"""

STATION_COVERAGE_DAILY = f"""
WITH times AS (
    SELECT DISTINCT station, event_ts, {EVENT_DATE} AS event_date FROM telemetry_history
    WHERE station IS NOT NULL AND event_ts IS NOT NULL),
pauses AS (
    SELECT *, {seconds("lag(event_ts) OVER w", "event_ts")} AS pause
    FROM times WINDOW w AS (PARTITION BY station, event_date ORDER BY event_ts)),
calendar AS (
    SELECT station,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
               AS event_date
    FROM times GROUP BY station)
SELECT station, event_date, count(DISTINCT floor(epoch_us(event_ts) / 1e7)) AS filled_slots,
       filled_slots / 8640 AS coverage, count(*) FILTER (pause > 60) AS gaps,
       max(pause) FILTER (pause > 60) AS longest_gap_sec
FROM calendar LEFT JOIN pauses USING (station, event_date) GROUP BY station, event_date
"""

HISTORY_CLOCK_REPAIR = f"""
WITH compared AS (
    SELECT *, floor({seconds(iso_time("ingest_ts"), "event_ts")} / 3600 + 0.5)::BIGINT AS lead,
           CASE WHEN lead BETWEEN 1 AND 14 THEN event_ts - to_hours(lead) END AS true_ts
    FROM telemetry_history)
SELECT * EXCLUDE (lead, true_ts) REPLACE (
    coalesce(true_ts, event_ts) AS event_ts,
    coalesce({utc("true_ts")}::DATE, event_date) AS event_date)
FROM compared
"""

HISTORY_REGULAR_SERIES = f"""
WITH {READINGS_CTE},
pairs AS (
    SELECT station, f, epoch_us(event_ts) AS t, lead(f) OVER w AS next_f,
           epoch_us(lead(event_ts) OVER w) AS next_t
    FROM readings WINDOW w AS (PARTITION BY station ORDER BY event_ts)),
ticks AS (SELECT *, (t // 10000000 + unnest(range(7))) * 10000000 AS tick FROM pairs)
SELECT station, to_timestamp(tick // 1000000) AS tick_ts,
       if(tick = t, f, f + (next_f - f) * (tick - t) / (next_t - t)) AS frequency_hz,
       if(tick = t, 0, next_t - t) / 1e6 AS span_sec
FROM ticks WHERE tick = t OR (tick > t AND tick < next_t AND next_t - t <= 60000000)
"""
