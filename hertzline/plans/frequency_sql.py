"""DuckDB reference SQL for the exact (non-approximate) frequency reports."""

from hertzline.plans.common_sql import (
    EVENT_DATE,
    LEVEL,
    READINGS_CTE,
    cut,
    seconds,
    utc,
)

_GRID_READINGS_CTE = """
readings AS (
    SELECT grid, station, event_ts, max(frequency_hz) AS f FROM telemetry_history
    WHERE grid IS NOT NULL AND station IS NOT NULL AND event_ts IS NOT NULL
      AND frequency_hz BETWEEN 45 AND 55
    GROUP BY ALL)"""

_STATION_WINDOW = "WINDOW w AS (PARTITION BY station ORDER BY event_ts)"


def _build_runs_cte(state_expr: str) -> str:
    return f"""
    marked AS (
        SELECT *, (lag(state) OVER w = state
                   AND {seconds("lag(event_ts) OVER w", "event_ts")} <= 60) IS NOT TRUE AS opens
        FROM (SELECT *, {state_expr} AS state FROM readings) {_STATION_WINDOW}),
    runs AS (SELECT *, sum(opens::INTEGER) OVER w AS run FROM marked {_STATION_WINDOW})"""


def _build_rollup_query(grain: str) -> str:
    return f"""
    SELECT '{grain}' AS grain, station, {cut(grain, "event_ts")} AS period_start,
           count(*) AS readings, min(f) AS min_hz, max(f) AS max_hz, avg(f) AS mean_hz,
           arg_min(f, event_ts) AS first_hz, arg_max(f, event_ts) AS last_hz
    FROM readings GROUP BY ALL"""


FREQUENCY_ROLLUPS = f"""
WITH {READINGS_CTE} {_build_rollup_query("minute")} UNION ALL {_build_rollup_query("hour")} UNION ALL {_build_rollup_query("day")}
"""

BAND_COMPLIANCE = f"""
WITH {READINGS_CTE},
timed AS (
    SELECT station, {EVENT_DATE} AS event_date,
           least(coalesce({seconds("event_ts", "lead(event_ts) OVER w")}, 0), 60) AS sec,
           CASE WHEN f < 49.9 OR f > 50.1 THEN 3 WHEN abs(f - 50) >= 0.05 THEN 2
                WHEN abs(f - 50) >= 0.02 THEN 1 ELSE 0 END AS class
    FROM readings {_STATION_WINDOW})
SELECT station, event_date, sum(if(class = 0, sec, 0)) AS normal_sec,
       sum(if(class = 1, sec, 0)) AS warning_sec, sum(if(class = 2, sec, 0)) AS critical_sec,
       sum(if(class = 3, sec, 0)) AS out_of_band_sec,
       sum(if(class < 3, sec, 0)) / nullif(sum(sec), 0) AS in_band_share
FROM timed GROUP BY ALL
"""

STUCK_SENSOR_RUNS = f"""
WITH {READINGS_CTE}, {_build_runs_cte("f")}
SELECT station, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings,
       f AS frequency_hz
FROM runs GROUP BY station, run, f HAVING {seconds("start_ts", "end_ts")} > 60
"""

EXCURSION_EPISODES = f"""
WITH {READINGS_CTE},
{_build_runs_cte("CASE WHEN f - 50 >= 0.05 THEN 'high' WHEN f - 50 <= -0.05 THEN 'low' END")},
episodes AS (
    SELECT station, min(event_ts) AS start_ts, max(event_ts) AS end_ts, state AS direction,
           count(*) AS readings, first(f ORDER BY abs(f - 50) DESC) AS peak_hz,
           first(event_ts ORDER BY abs(f - 50) DESC, event_ts) AS peak_ts
    FROM runs WHERE state IS NOT NULL GROUP BY station, run, state)
SELECT *, peak_hz < 49.9 OR peak_hz > 50.1 AS left_band FROM episodes
"""

STEEPEST_RAMPS = f"""
WITH {READINGS_CTE},
ramps AS (
    SELECT {EVENT_DATE} AS event_date, station, lag(event_ts) OVER w AS start_ts,
           event_ts AS end_ts, {LEVEL} - lag({LEVEL}) OVER w AS change_mhz,
           {seconds("start_ts", "end_ts")} AS sec
    FROM readings {_STATION_WINDOW})
SELECT event_date,
       row_number() OVER (
           PARTITION BY event_date
           ORDER BY abs(change_mhz / sec) DESC, end_ts, station)::INTEGER AS place,
       station, start_ts, end_ts, change_mhz, change_mhz / sec AS rate_mhz_per_sec
FROM ramps WHERE sec BETWEEN 1 AND 60 AND change_mhz <> 0 QUALIFY place <= 20
"""

DEVIATION_HISTOGRAM = f"""
WITH {_GRID_READINGS_CTE},
bins AS (
    SELECT grid, (floor({LEVEL} / 5) * 5)::INTEGER AS bin_start_mhz, count(*) AS readings
    FROM readings GROUP BY ALL)
SELECT *, readings / sum(readings) OVER w AS share,
       sum(readings) OVER (w ORDER BY bin_start_mhz) / sum(readings) OVER w AS cumulative_share
FROM bins WINDOW w AS (PARTITION BY grid)
"""

TIME_OF_DAY_PROFILE = f"""
WITH {_GRID_READINGS_CTE}
SELECT grid, hour({utc("event_ts")})::INTEGER AS hour,
       (minute({utc("event_ts")}) // 15)::INTEGER AS quarter_no, count(*) AS readings,
       count(DISTINCT {EVENT_DATE}) AS days, avg(f) AS mean_hz,
       sqrt(avg((f - 50) ** 2)) AS rms_deviation_hz,
       avg((abs(f - 50) >= 0.02)::INTEGER) AS warn_share
FROM readings GROUP BY ALL
"""

GRID_WIDE_DISTURBANCES = f"""
WITH {_GRID_READINGS_CTE}
SELECT grid, {cut("minute", "event_ts")} AS minute_start,
       count(DISTINCT station) AS reporting_stations,
       count(DISTINCT station) FILTER (abs(f - 50) >= 0.05) AS affected_stations,
       min(f) AS min_hz, median(f) AS median_hz, max(f) AS max_hz
FROM readings GROUP BY 1, 2
HAVING affected_stations >= 2 AND 2 * affected_stations > reporting_stations
"""

STATION_BIAS = f"""
WITH {_GRID_READINGS_CTE},
slotted AS (
    SELECT grid, station, floor(epoch_us(event_ts) / 1e7) AS slot,
           arg_min({LEVEL}, event_ts) AS level
    FROM readings GROUP BY ALL),
offsets AS (
    SELECT grid, station, level - median(level) OVER w AS difference FROM slotted
    WINDOW w AS (PARTITION BY grid, slot) QUALIFY count(*) OVER w >= 3)
SELECT grid, station, count(*) AS slots, avg(difference) AS bias_mhz,
       avg(abs(difference)) AS mean_abs_offset_mhz
FROM offsets GROUP BY ALL
"""

WARNING_HYSTERESIS = f"""
WITH {READINGS_CTE},
trials AS (
    SELECT station, event_ts, abs(f - 50) AS size,
           unnest([0.02, 0.015, 0.01, 0.005]::DOUBLE[]) AS release_hz
    FROM readings),
switches AS (
    SELECT station, release_hz, size >= 0.02 AS raised,
           lag(raised, 1, false) OVER (PARTITION BY station, release_hz ORDER BY event_ts) AS held
    FROM trials WHERE size >= 0.02 OR size < release_hz)
SELECT station, release_hz, count(*) AS warnings FROM switches
WHERE raised AND NOT held GROUP BY ALL
"""

_GRID_LEVELS_CTE = f"""
{_GRID_READINGS_CTE},
slotted AS (
    SELECT grid, station, floor(epoch_us(event_ts) / 1e7) * 10 AS sec,
           arg_min({LEVEL}, event_ts) AS level
    FROM readings GROUP BY ALL),
levels AS (SELECT grid, sec, median(level) AS level FROM slotted GROUP BY ALL)"""

GRID_CLOCK_DRIFT = f"""
WITH {_GRID_LEVELS_CTE},
days AS (
    SELECT grid, {utc("to_timestamp(sec)")}::DATE AS event_date, count(*) * 10 AS covered_sec,
           sum(level / 50000 * 10) AS drift_sec
    FROM levels GROUP BY ALL)
SELECT *, sum(drift_sec) OVER (PARTITION BY grid ORDER BY event_date) AS total_drift_sec FROM days
"""

RESERVE_ACTIVATION = f"""
WITH {_GRID_LEVELS_CTE},
answers AS (
    SELECT *, if(abs(level) > 10, least(1, greatest(-1, -level / 200)), 0) AS power FROM levels)
SELECT grid, to_timestamp(floor(sec / 900) * 900) AS quarter_start, count(*) * 10 AS covered_sec,
       sum(greatest(power, 0) * 10) AS feed_in_sec, sum(greatest(-power, 0) * 10) AS absorb_sec,
       max(abs(power)) AS peak_share
FROM answers GROUP BY ALL
"""

HOUR_CHANGE_STEPS = f"""
WITH {_GRID_LEVELS_CTE},
means AS (SELECT grid, floor(sec / 300) * 300 AS since, avg(level) AS mean FROM levels GROUP BY ALL)
SELECT a.grid, to_timestamp(a.since) AS hour_start, b.mean AS before_mhz, a.mean AS after_mhz,
       a.mean - b.mean AS step_mhz
FROM means a JOIN means b ON b.grid = a.grid AND b.since = a.since - 300
WHERE a.since % 3600 = 0
"""
