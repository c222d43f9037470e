-- One row per user session, from the same session rule as sessionize.sql.
WITH d AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM user_activity),
g AS (
  SELECT *, CASE WHEN LAG(ts) OVER w IS NULL OR ts > LAG(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
s AS (
  SELECT *, CAST(SUM(opens) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no
  FROM g
)
SELECT user_id, session_no, MIN(ts) AS session_start, MAX(ts) AS session_end,
       EPOCH_US(MAX(ts)) / 1e6 - EPOCH_US(MIN(ts)) / 1e6 AS duration_s,
       COUNT(*) AS events,
       CAST(SUM(CASE WHEN lower(event_type) = 'payment' THEN 1 ELSE 0 END) AS BIGINT) AS payments
FROM s GROUP BY user_id, session_no
