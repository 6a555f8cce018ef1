"""DuckDB reference SQL for the detectors. The recursive cooldown CTE finds one alert per step."""

from hertzline.plans.common_sql import (
    DECIMAL_PATTERN,
    POSITIONS_CTE,
    TELEMETRY_CTE,
    iso_time,
    json_object,
    seconds,
    text,
)

_DEFAULT_PROFILE = """(
    SELECT '' AS profile, NULL::DOUBLE AS nominal_hz, NULL::DOUBLE AS freq_low,
           NULL::DOUBLE AS freq_high, NULL::DOUBLE AS dev_warn, NULL::DOUBLE AS dev_crit,
           NULL::DOUBLE AS hard_min, NULL::DOUBLE AS hard_max, NULL::INTEGER AS stale_sec,
           NULL::INTEGER AS cooldown_sec)"""


def _numeric(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text(field)}, '\s*({DECIMAL_PATTERN}|NaN)\s*')
        THEN {text(field)}::DOUBLE END"""


def _build_inputs_cte(source_table: str) -> str:
    event_time = iso_time(
        f"""coalesce(nullif({text("@timestamp")}, ''), {text("ts")})"""
    )
    return f"""
    inputs AS (
        SELECT partition_no, offset_no, appended_at AS clock,
               coalesce({text("n")}, {text("station")}, 'unknown') AS station,
               {text("frequency_hz")} IS NOT NULL AS given, {_numeric("frequency_hz")} AS f,
               {_numeric("deviation_hz")} AS stated, {seconds(event_time, "appended_at")} AS age
        FROM (SELECT *, {json_object("payload")} AS j FROM {source_table}) WHERE j IS NOT NULL)"""


def _build_raised_alerts_cte(profiles_table: str = _DEFAULT_PROFILE) -> str:
    # Detect NaN as a string: DuckDB evaluates isnan from Parquet statistics, which exclude NaN.
    def compare(expr: str, operator: str, setting: str, default: str) -> str:
        threshold = f"coalesce({setting}, {default}::DOUBLE)"
        not_nan = f"NOT contains(concat({expr}, {threshold}), 'nan')"
        return f"(({expr} {operator} {threshold} AND {not_nan}) IS TRUE)"

    return f"""
    judged AS (
        SELECT *, coalesce(cooldown_sec, 120) AS cooldown,
               coalesce(stated, f - coalesce(nominal_hz, 50)) AS v,
               {compare("f", "<", "hard_min", "45")} OR {compare("f", ">", "hard_max", "55")} AS wild,
               f IS NOT NULL AND NOT wild AS sound,
               {compare("abs(v)", ">=", "dev_crit", "0.05")} AS critical
        FROM inputs, {profiles_table}),
    raised AS (
        SELECT *, 'DATA_MISSING_FIELD' AS alert_type, 4 AS severity FROM judged WHERE NOT given
        UNION ALL SELECT *, 'DATA_BAD_TYPE', 4 FROM judged WHERE given AND f IS NULL
        UNION ALL SELECT *, 'FREQ_OUTLIER_HARD', 5 FROM judged WHERE wild
        UNION ALL SELECT *, 'FREQ_OUT_OF_BAND', if(critical, 4, 3) FROM judged WHERE sound
            AND ({compare("f", "<", "freq_low", "49.9")} OR {compare("f", ">", "freq_high", "50.1")})
        UNION ALL SELECT *, 'FREQ_DEVIATION_CRIT', 4 FROM judged WHERE sound AND critical
        UNION ALL SELECT *, 'FREQ_DEVIATION_WARN', 2 FROM judged WHERE sound
            AND {compare("abs(v)", ">=", "dev_warn", "0.02")}
            AND {compare("abs(v)", "<", "dev_crit", "0.05")}
        UNION ALL SELECT *, 'STALE_EVENT', 3 FROM judged
            WHERE sound AND age > coalesce(stale_sec, 60))"""


_COOLDOWN_CTE = """
moments AS (SELECT DISTINCT profile, station, alert_type, cooldown, clock FROM raised),
hops AS MATERIALIZED (
    SELECT m.*, later.clock AS next_clock
    FROM (SELECT *, clock + to_seconds(cooldown) AS ready FROM moments WHERE cooldown > 0) m
    ASOF JOIN moments later ON m.profile = later.profile AND m.station = later.station
        AND m.alert_type = later.alert_type AND m.ready <= later.clock),
sendings AS (
    SELECT profile, station, alert_type, min(clock) AS clock FROM moments GROUP BY ALL
    UNION ALL
    SELECT profile, station, alert_type, next_clock
    FROM sendings JOIN hops USING (profile, station, alert_type, clock))"""

_SENT_ALERTS = """
SELECT partition_no, offset_no, alert_type, severity, station, clock AS alert_generated_at
FROM raised JOIN sendings USING (profile, station, alert_type, clock)
QUALIFY row_number() OVER (
    PARTITION BY station, alert_type, clock ORDER BY partition_no, offset_no) = 1"""

RULE_ALERT_CANDIDATES = f"""
WITH {_build_inputs_cte("telemetry_topic")}, {_build_raised_alerts_cte()}
SELECT partition_no, offset_no, alert_type, severity, station,
       CASE WHEN starts_with(alert_type, 'FREQ_') THEN f END AS frequency_hz,
       CASE WHEN starts_with(alert_type, 'FREQ_') THEN v END AS deviation_hz,
       CASE WHEN starts_with(alert_type, 'FREQ_') THEN abs(v) END AS abs_deviation_hz,
       CASE WHEN alert_type = 'STALE_EVENT' THEN age END AS age_sec
FROM raised
"""

RULE_ALERTS_STREAM = f"""
WITH RECURSIVE {_build_inputs_cte("telemetry_topic")}, {_build_raised_alerts_cte()}, {_COOLDOWN_CTE} {_SENT_ALERTS}
"""

RULE_ALERTS_RESUME_STREAM = f"""
WITH RECURSIVE {POSITIONS_CTE},
unread AS (
    SELECT t.* FROM telemetry_topic t JOIN positions USING (topic, partition_no)
    WHERE group_id = 'frequency-alert-engine' AND offset_no >= next_offset),
{_build_inputs_cte("unread")}, {_build_raised_alerts_cte()}, {_COOLDOWN_CTE} {_SENT_ALERTS}
"""

RULE_ALERTS_BACKTEST = f"""
WITH RECURSIVE inputs AS (
    SELECT event_ts AS clock, coalesce(station, 'unknown') AS station,
           frequency_hz IS NOT NULL AS given, frequency_hz AS f, deviation_hz AS stated,
           {seconds("event_ts", iso_time("ingest_ts"))} AS age
    FROM telemetry_history WHERE event_ts IS NOT NULL),
{_build_raised_alerts_cte()}, {_COOLDOWN_CTE}
SELECT s.station, s.alert_type, s.clock AS event_ts, count(*) - 1 AS suppressed,
       max(r.clock) AS last_raised_ts
FROM raised r ASOF JOIN sendings s
    ON r.station = s.station AND r.alert_type = s.alert_type AND r.clock >= s.clock
GROUP BY ALL
"""

RULE_SETTINGS_COMPARISON = f"""
WITH RECURSIVE {_build_inputs_cte("telemetry_topic")}, {_build_raised_alerts_cte("rule_settings")}, {_COOLDOWN_CTE},
sent_counts AS (SELECT profile, alert_type, count(*) AS sent FROM sendings GROUP BY ALL)
SELECT profile, alert_type, count(*) AS raised, if(cooldown > 0, sent, count(*)) AS sent,
       count(DISTINCT station) AS stations
FROM raised JOIN sent_counts USING (profile, alert_type)
GROUP BY profile, alert_type, cooldown, sent
"""

DEVIATION_ALERTS_STREAM = f"""
WITH {TELEMETRY_CTE}
SELECT partition_no, offset_no, event_ts, 'grid_alert' AS event_type, 'spark_rules' AS detector,
       if(abs(deviation_hz) >= 0.05, 'FREQ_DEVIATION_CRIT', 'FREQ_DEVIATION_WARN') AS alert_type,
       format('Deviazione alta: {{:,.6f}} Hz', deviation_hz) AS reason,
       if(abs(deviation_hz) >= 0.05, 3, 2) AS severity,
       grid, station, source, frequency_hz, deviation_hz
FROM telemetry WHERE abs(deviation_hz) >= 0.02
"""
