-- Exact profile of every activity column, stated directly: counts, distinct
-- values, range, mean and nearest-rank quartiles (the value at rank ceil(p * n)).
WITH d AS (SELECT DISTINCT * FROM user_activity),
p AS (
  SELECT 'event_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(event_id) AS nulls,
         COUNT(DISTINCT event_id) AS distinct_values, CAST(COUNT(event_id) AS DOUBLE) / COUNT(*) AS completeness,
         MIN(CAST(event_id AS DOUBLE)) AS min_value, MAX(CAST(event_id AS DOUBLE)) AS max_value, AVG(CAST(event_id AS DOUBLE)) AS mean,
         (SELECT CAST(event_id AS DOUBLE) FROM (SELECT event_id, ROW_NUMBER() OVER (ORDER BY event_id) AS rn, COUNT(*) OVER () AS n FROM d WHERE event_id IS NOT NULL) WHERE rn = CEIL(0.25 * n)) AS q1,
         (SELECT CAST(event_id AS DOUBLE) FROM (SELECT event_id, ROW_NUMBER() OVER (ORDER BY event_id) AS rn, COUNT(*) OVER () AS n FROM d WHERE event_id IS NOT NULL) WHERE rn = CEIL(0.5 * n)) AS median,
         (SELECT CAST(event_id AS DOUBLE) FROM (SELECT event_id, ROW_NUMBER() OVER (ORDER BY event_id) AS rn, COUNT(*) OVER () AS n FROM d WHERE event_id IS NOT NULL) WHERE rn = CEIL(0.75 * n)) AS q3
  FROM d
  UNION ALL
  SELECT 'user_id' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(user_id) AS nulls,
         COUNT(DISTINCT user_id) AS distinct_values, CAST(COUNT(user_id) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'ts' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(ts) AS nulls,
         COUNT(DISTINCT ts) AS distinct_values, CAST(COUNT(ts) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'ingest_ts' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(ingest_ts) AS nulls,
         COUNT(DISTINCT ingest_ts) AS distinct_values, CAST(COUNT(ingest_ts) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'event_type' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(event_type) AS nulls,
         COUNT(DISTINCT event_type) AS distinct_values, CAST(COUNT(event_type) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'device' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(device) AS nulls,
         COUNT(DISTINCT device) AS distinct_values, CAST(COUNT(device) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'subscription_level' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(subscription_level) AS nulls,
         COUNT(DISTINCT subscription_level) AS distinct_values, CAST(COUNT(subscription_level) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'is_banned' AS column_name, 'boolean' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(is_banned) AS nulls,
         COUNT(DISTINCT is_banned) AS distinct_values, CAST(COUNT(is_banned) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'amount' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(amount) AS nulls,
         COUNT(DISTINCT amount) AS distinct_values, CAST(COUNT(amount) AS DOUBLE) / COUNT(*) AS completeness,
         MIN(CAST(amount AS DOUBLE)) AS min_value, MAX(CAST(amount AS DOUBLE)) AS max_value, AVG(CAST(amount AS DOUBLE)) AS mean,
         (SELECT CAST(amount AS DOUBLE) FROM (SELECT amount, ROW_NUMBER() OVER (ORDER BY amount) AS rn, COUNT(*) OVER () AS n FROM d WHERE amount IS NOT NULL) WHERE rn = CEIL(0.25 * n)) AS q1,
         (SELECT CAST(amount AS DOUBLE) FROM (SELECT amount, ROW_NUMBER() OVER (ORDER BY amount) AS rn, COUNT(*) OVER () AS n FROM d WHERE amount IS NOT NULL) WHERE rn = CEIL(0.5 * n)) AS median,
         (SELECT CAST(amount AS DOUBLE) FROM (SELECT amount, ROW_NUMBER() OVER (ORDER BY amount) AS rn, COUNT(*) OVER () AS n FROM d WHERE amount IS NOT NULL) WHERE rn = CEIL(0.75 * n)) AS q3
  FROM d
  UNION ALL
  SELECT 'currency' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(currency) AS nulls,
         COUNT(DISTINCT currency) AS distinct_values, CAST(COUNT(currency) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'txn_status' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(txn_status) AS nulls,
         COUNT(DISTINCT txn_status) AS distinct_values, CAST(COUNT(txn_status) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'cross_border' AS column_name, 'boolean' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(cross_border) AS nulls,
         COUNT(DISTINCT cross_border) AS distinct_values, CAST(COUNT(cross_border) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'verification' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(verification) AS nulls,
         COUNT(DISTINCT verification) AS distinct_values, CAST(COUNT(verification) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'merchant_category' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(merchant_category) AS nulls,
         COUNT(DISTINCT merchant_category) AS distinct_values, CAST(COUNT(merchant_category) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
  UNION ALL
  SELECT 'is_fraud' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(is_fraud) AS nulls,
         COUNT(DISTINCT is_fraud) AS distinct_values, CAST(COUNT(is_fraud) AS DOUBLE) / COUNT(*) AS completeness,
         MIN(CAST(is_fraud AS DOUBLE)) AS min_value, MAX(CAST(is_fraud AS DOUBLE)) AS max_value, AVG(CAST(is_fraud AS DOUBLE)) AS mean,
         (SELECT CAST(is_fraud AS DOUBLE) FROM (SELECT is_fraud, ROW_NUMBER() OVER (ORDER BY is_fraud) AS rn, COUNT(*) OVER () AS n FROM d WHERE is_fraud IS NOT NULL) WHERE rn = CEIL(0.25 * n)) AS q1,
         (SELECT CAST(is_fraud AS DOUBLE) FROM (SELECT is_fraud, ROW_NUMBER() OVER (ORDER BY is_fraud) AS rn, COUNT(*) OVER () AS n FROM d WHERE is_fraud IS NOT NULL) WHERE rn = CEIL(0.5 * n)) AS median,
         (SELECT CAST(is_fraud AS DOUBLE) FROM (SELECT is_fraud, ROW_NUMBER() OVER (ORDER BY is_fraud) AS rn, COUNT(*) OVER () AS n FROM d WHERE is_fraud IS NOT NULL) WHERE rn = CEIL(0.75 * n)) AS q3
  FROM d
  UNION ALL
  SELECT 'props' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) - COUNT(props) AS nulls,
         COUNT(DISTINCT props) AS distinct_values, CAST(COUNT(props) AS DOUBLE) / COUNT(*) AS completeness,
         CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
  FROM d
)
SELECT *, printf('%s (%s): %d rows, %.1f%% complete, %d distinct values',
                 column_name, data_type, rows, completeness * 100, distinct_values) AS summary
FROM p
