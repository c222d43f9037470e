-- The ten dimension values whose mean payment amount deviates most from the
-- overall mean, by z-score.
WITH p AS (
  SELECT DISTINCT event_id, merchant_category, currency, txn_status, verification, device, cross_border, amount
  FROM user_activity WHERE lower(event_type) = 'payment' AND amount IS NOT NULL
),
o AS (SELECT AVG(amount) AS mu, STDDEV_SAMP(amount) AS s FROM p),
l AS (
  SELECT 'merchant_category' AS dimension, merchant_category AS value, amount FROM p
  UNION ALL SELECT 'currency', currency, amount FROM p
  UNION ALL SELECT 'txn_status', txn_status, amount FROM p
  UNION ALL SELECT 'verification', verification, amount FROM p
  UNION ALL SELECT 'device', device, amount FROM p
  UNION ALL SELECT 'cross_border', CASE WHEN cross_border THEN 'true' WHEN NOT cross_border THEN 'false' END, amount FROM p
),
g AS (SELECT dimension, value, COUNT(*) AS n, AVG(amount) AS group_mean FROM l GROUP BY dimension, value),
z AS (SELECT g.*, (group_mean - o.mu) / (o.s / SQRT(n)) AS z FROM g, o)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ABS(z) DESC NULLS LAST, dimension, value NULLS FIRST) AS INTEGER) AS rank,
       dimension, value, n, group_mean, z
FROM z
QUALIFY rank <= 10
