-- Counts, row shares and lift between cross-border use and verification result.
WITH p AS (
  SELECT DISTINCT event_id, cross_border, verification
  FROM user_activity WHERE lower(event_type) = 'payment'
),
g AS (SELECT cross_border, verification, COUNT(*) AS n_ab FROM p GROUP BY cross_border, verification)
SELECT cross_border, verification, n_ab,
       n_ab / SUM(n_ab) OVER (PARTITION BY cross_border) AS row_share,
       CAST(n_ab AS DOUBLE) * SUM(n_ab) OVER ()
         / (SUM(n_ab) OVER (PARTITION BY cross_border) * SUM(n_ab) OVER (PARTITION BY verification)) AS lift
FROM g
