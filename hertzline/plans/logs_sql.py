"""DuckDB SQL equivalents of the topic data quality and consumer lag queries."""

from hertzline.plans.common_sql import POSITIONS_CTE, TELEMETRY_CTE, seconds

_ALL_RECORDS_CTE = """
all_records AS (
    SELECT topic, partition_no, offset_no, min(appended_at) AS appended_at
    FROM (FROM telemetry_topic UNION ALL FROM alert_topic) GROUP BY ALL)"""

TELEMETRY_QUARANTINE = f"""
WITH {TELEMETRY_CTE}
SELECT partition_no, offset_no, appended_at,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN stream IS DISTINCT FROM 'telemetry' THEN 'other_stream'
            WHEN deviation_hz IS NULL THEN 'no_deviation'
            WHEN event_ts IS NULL THEN 'bad_time'
            WHEN frequency_hz IS NULL OR phase_deg IS NULL OR dt IS NULL THEN 'missing_feature'
       END AS reason, payload
FROM decoded WHERE reason IS NOT NULL
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {TELEMETRY_CTE},
members AS (
    SELECT appended_at, e.key AS field_name, e.type FROM records, json_each(j) e
    QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no, e.key ORDER BY e.id DESC) = 1)
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(type) END AS json_type,
       CASE WHEN field_name IN (
                'phase_deg', 'dt', 'frequency_hz', 'deviation_hz', 'abs_deviation_mhz')
            THEN 'number'
            WHEN field_name IN ('@timestamp', 'ingest_ts', 'source_ts_raw', 'stream',
                'event_type', 'grid', 'source', 'n', 'd')
            THEN 'string' END AS declared_type,
       count(*) AS records, min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM members GROUP BY ALL
"""

TOPIC_OFFSET_GAPS = f"""
WITH {_ALL_RECORDS_CTE}
SELECT topic, partition_no, offset_no + 1 AS first_missing,
       lead(offset_no) OVER w - 1 AS last_missing, last_missing - offset_no AS missing,
       appended_at AS before_at, lead(appended_at) OVER w AS after_at
FROM all_records WINDOW w AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing > 0
"""

CONSUMER_BACKLOG = f"""
WITH {_ALL_RECORDS_CTE}, {POSITIONS_CTE}
SELECT group_id, topic, partition_no, next_offset, max(offset_no) + 1 AS end_offset,
       count(*) FILTER (offset_no >= next_offset) AS pending,
       min(appended_at) FILTER (offset_no >= next_offset) AS oldest_pending_at
FROM (SELECT DISTINCT group_id, topic FROM offset_commits)
JOIN all_records USING (topic) LEFT JOIN positions USING (group_id, topic, partition_no)
GROUP BY group_id, topic, partition_no, next_offset
"""

TELEMETRY_DEDUP_STREAM = f"""
WITH {TELEMETRY_CTE}
SELECT partition_no, offset_no, appended_at, station, event_ts, payload FROM telemetry
QUALIFY station IS NULL OR event_ts IS NULL OR row_number() OVER (
    PARTITION BY station, event_ts ORDER BY appended_at, partition_no, offset_no) = 1
"""

WATERMARK_LOSSES = f"""
WITH {TELEMETRY_CTE},
arrivals AS (
    SELECT source, event_ts,
           max(date_trunc('millisecond', event_ts)) OVER (
               PARTITION BY topic ORDER BY floor(epoch_us(appended_at) / 1e7)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS newest_seen
    FROM telemetry WHERE event_ts IS NOT NULL)
SELECT source, delay_sec, count(*) AS records,
       count(*) FILTER ({seconds("event_ts", "newest_seen")} >= delay_sec) AS late_records,
       late_records / count(*) AS late_share
FROM (SELECT *, unnest([10, 60, 600, 3600, 7200, 86400, 172800]) AS delay_sec FROM arrivals)
GROUP BY source, delay_sec
"""

CONSUMER_LAG_HISTORY = f"""
WITH {_ALL_RECORDS_CTE},
ends AS (
    SELECT group_id, c.topic, c.partition_no, next_offset, committed_at,
           max(offset_no) + 1 AS end_offset
    FROM offset_commits c LEFT JOIN all_records r
        ON r.topic = c.topic AND r.partition_no = c.partition_no AND appended_at <= committed_at
    GROUP BY ALL)
SELECT *, if(end_offset < next_offset, 0, end_offset - next_offset) AS lag_offsets FROM ends
"""
