-- Per-user attributes for segment rules, computed directly from the activity stream.
WITH d AS (SELECT DISTINCT * FROM user_activity),
u AS (
  SELECT user_id,
         COUNT(*) AS event_count,
         COUNT(*) FILTER (WHERE lower(event_type) = 'login') AS login_count,
         COUNT(DISTINCT CAST(ts AS DATE)) AS days_active,
         COALESCE(SUM(amount) FILTER (WHERE lower(event_type) = 'payment'), 0.0) AS spend,
         COUNT(amount) FILTER (WHERE lower(event_type) = 'payment') AS paid,
         COUNT(*) FILTER (WHERE lower(event_type) = 'payment' AND txn_status = 'declined') AS declined,
         COUNT(txn_status) FILTER (WHERE lower(event_type) = 'payment') AS with_status,
         arg_max(subscription_level, struct_pack(t := ts, e := event_id))
           FILTER (WHERE lower(event_type) = 'subscribe' AND subscription_level IS NOT NULL) AS lvl,
         arg_max(is_banned, struct_pack(t := ts, e := event_id)) FILTER (WHERE is_banned IS NOT NULL) AS banned
  FROM d GROUP BY user_id
),
top AS (SELECT user_id FROM u ORDER BY event_count DESC, user_id LIMIT 10)
SELECT u.user_id, event_count, login_count, days_active, spend,
       spend / NULLIF(paid, 0) AS avgBasket_value,
       CAST(declined AS DOUBLE) / NULLIF(with_status, 0) AS decline_rate,
       lower(trim(lvl)) AS subscription_level,
       banned AS is_banned,
       u.user_id IN (SELECT user_id FROM top) AS top10users,
       CAST(NULL AS VARCHAR) AS country
FROM u
