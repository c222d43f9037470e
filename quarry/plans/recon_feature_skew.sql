-- Every user and hour of the week spelled out for both versions of the features.
WITH e AS (
  SELECT DISTINCT ON (event_id) user_id, lower(event_type) = 'payment' AS paid, amount,
         (isodow(ts) - 1) * 24 + hour(ts) AS src, (isodow(ingest_ts) - 1) * 24 + hour(ingest_ts) AS trg
  FROM user_activity
),
slots AS (SELECT user_id, h FROM (SELECT DISTINCT user_id FROM e), range(168) r(h)),
s AS (SELECT user_id, src AS h, count(*) AS n, CAST(floor(max(amount) FILTER (WHERE paid)) AS BIGINT) AS top FROM e GROUP BY ALL),
t AS (SELECT user_id, trg AS h, count(*) AS n, CAST(floor(max(amount) FILTER (WHERE paid)) AS BIGINT) AS top FROM e GROUP BY ALL),
w AS (
  SELECT h, coalesce(s.n, 0) AS sn, coalesce(t.n, 0) AS tn, s.top AS st, t.top AS tt
  FROM slots LEFT JOIN s USING (user_id, h) LEFT JOIN t USING (user_id, h)
),
l AS (
  SELECT format('events_{:03d}', h) AS variable, sn AS a, tn AS b FROM w
  UNION ALL SELECT format('top_{:03d}', h), st, tt FROM w
),
c AS (
  SELECT variable, count(*) AS tot_cnt, count(a) AS src_count, count(b) AS trg_count,
         count(*) FILTER (WHERE a = 0) AS src_zero_count, count(*) FILTER (WHERE b = 0) AS trg_zero_count,
         avg(a) AS src_mean, avg(b) AS trg_mean
  FROM l GROUP BY variable
)
SELECT *, (src_count - trg_count) / nullif(src_count + trg_count, 0) AS count_alert,
       abs(src_zero_count - trg_zero_count) / nullif(src_zero_count + trg_zero_count, 0) AS zero_alert,
       abs(src_mean - trg_mean) / nullif(src_mean + trg_mean, 0) AS mean_alert
FROM c
