"""DuckDB SQL equivalents of the poll queries that do not require XML parsing."""

POLL_OUTAGES = r"""
WITH polls AS (
    SELECT poller, poll_id, polled_at,
           coalesce(message = '' OR regexp_matches(message, '(^|\n)__CURL_FAIL__'), true) AS failed
    FROM poll_messages),
numbered AS (
    SELECT *, sum((NOT failed)::INTEGER) OVER w AS successes, lead(polled_at) OVER w AS next_at
    FROM polls WINDOW w AS (PARTITION BY poller ORDER BY polled_at, poll_id))
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, poller,
       min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS failed_polls,
       last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM numbered WHERE failed GROUP BY poller, successes
"""
