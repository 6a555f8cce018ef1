"""DuckDB SQL equivalents of the feature and label queries."""

from hertzline.plans.common_sql import EVENT_DATE, TELEMETRY_CTE, utc


def _build_features_query(table: str) -> str:
    return f"""
    SELECT event_ts, station, frequency_hz, deviation_hz, phase_deg, dt,
           abs(deviation_hz) AS dev_abs_hz, abs(dt) AS dt_abs,
           hour({utc("event_ts")})::INTEGER AS hour,
           (abs(deviation_hz) >= 0.02 OR abs(dt) >= 120)::INTEGER AS label
    FROM {table}
    WHERE event_ts IS NOT NULL AND isfinite(frequency_hz) AND isfinite(deviation_hz)
      AND isfinite(phase_deg) AND isfinite(dt)"""


def _unpivot_features(table: str) -> str:
    return f"""(UNPIVOT {table}
        ON frequency_hz, deviation_hz, phase_deg, dt, dev_abs_hz, dt_abs, hour
        INTO NAME feature VALUE x)"""


_TRAINING_ROWS_CTE = (
    f"usable AS ({_build_features_query('telemetry_history')} AND station IS NOT NULL)"
)

_FEATURE_NAMES_CTE = """
feature_names AS (
    SELECT unnest(['frequency_hz', 'deviation_hz', 'phase_deg', 'dt', 'dev_abs_hz', 'dt_abs',
                   'hour']) AS feature)"""

TRAINING_FEATURES = f"WITH {_TRAINING_ROWS_CTE} SELECT * FROM usable"

LABEL_DISTRIBUTION = f"""
WITH {_TRAINING_ROWS_CTE}
SELECT label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       count(*) OVER () = 2 AS can_train
FROM usable GROUP BY label
"""

STATION_INDEX = f"""
WITH {_TRAINING_ROWS_CTE}, {TELEMETRY_CTE},
known AS (
    SELECT station, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, station) - 1 AS idx
    FROM usable GROUP BY station),
streamed AS (SELECT station, count(*) AS n FROM telemetry GROUP BY station)
SELECT coalesce(k.station, s.station) AS station,
       coalesce(idx, (SELECT count(*) FROM known)) AS station_idx,
       coalesce(k.n, 0) AS training_rows, coalesce(s.n, 0) AS stream_records
FROM known k FULL JOIN streamed s ON k.station = s.station
"""

FEATURE_AUC = f"""
WITH {_TRAINING_ROWS_CTE}, {_FEATURE_NAMES_CTE},
ranked AS (
    SELECT feature, label, rank() OVER (PARTITION BY feature ORDER BY x)
               + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS middle_rank
    FROM {_unpivot_features("usable")})
SELECT feature, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(middle_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM feature_names LEFT JOIN ranked USING (feature) GROUP BY feature
"""

FEATURE_DRIFT = f"""
WITH {_TRAINING_ROWS_CTE}, {TELEMETRY_CTE}, {_FEATURE_NAMES_CTE},
samples AS (
    SELECT *, true AS old FROM usable UNION ALL SELECT *, false FROM ({_build_features_query("telemetry")})),
counted AS (
    SELECT feature, x, count(*) FILTER (old) AS olds, count(*) FILTER (NOT old) AS news
    FROM {_unpivot_features("samples")} GROUP BY ALL),
compared AS (
    SELECT *, sum(olds) OVER so_far / nullif(sum(olds) OVER w, 0)
              - sum(news) OVER so_far / nullif(sum(news) OVER w, 0) AS apart,
           x < min(if(olds > 0, x, NULL)) OVER w OR x > max(if(olds > 0, x, NULL)) OVER w AS outside
    FROM counted WINDOW w AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x))
SELECT feature, coalesce(sum(olds), 0)::BIGINT AS history_rows,
       coalesce(sum(news), 0)::BIGINT AS fresh_rows, max(abs(apart)) AS distance,
       coalesce(sum(news) FILTER (outside), 0)::BIGINT AS outside_range
FROM feature_names LEFT JOIN compared USING (feature) GROUP BY feature
"""

ML_ALERT_AUDIT = f"""
WITH {_TRAINING_ROWS_CTE},
judged AS (
    SELECT {EVENT_DATE} AS event_date, max(label) = 1 AS anomalous,
           EXISTS (SELECT 1 FROM alert_index i WHERE detector = 'spark_ml'
                   AND i.station = u.station AND i.event_ts = u.event_ts) AS flagged
    FROM usable u GROUP BY station, event_ts)
SELECT event_date, count(*) FILTER (anomalous AND flagged) AS hits,
       count(*) FILTER (anomalous AND NOT flagged) AS misses,
       count(*) FILTER (flagged AND NOT anomalous) AS false_alarms,
       count(*) FILTER (NOT flagged AND NOT anomalous) AS quiet,
       hits / nullif(hits + false_alarms, 0) AS alert_precision,
       hits / nullif(hits + misses, 0) AS alert_recall
FROM judged GROUP BY event_date
"""
