-- Session numbers per user: a new session opens when the gap to the user's
-- previous distinct event is over 30 minutes.
WITH d AS (SELECT DISTINCT event_id, user_id, ts FROM user_activity),
g AS (
  SELECT event_id, user_id, ts,
         CASE WHEN LAG(ts) OVER w IS NULL OR ts > LAG(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
)
SELECT event_id, user_id, ts,
       CAST(SUM(opens) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no
FROM g
