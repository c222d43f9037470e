-- Each day beside every earlier day of its group within 28 days.
WITH e AS (
  SELECT DISTINCT ON (event_id) CAST(ts AS DATE) AS day, merchant_category AS c, cross_border AS x, txn_status = 'declined' AS d
  FROM user_activity WHERE lower(event_type) = 'payment' AND txn_status IS NOT NULL
),
g AS (SELECT day, c, x, count(*) AS n, count(*) FILTER (WHERE d) AS k FROM e GROUP BY ALL),
b AS (
  SELECT g.day, g.c, g.x, g.n, g.k, coalesce(sum(p.n), 0) AS bn, sum(p.k) / sum(p.n) AS r
  FROM g LEFT JOIN g p ON p.c IS NOT DISTINCT FROM g.c AND p.x IS NOT DISTINCT FROM g.x AND p.day < g.day AND p.day >= g.day - 28
  GROUP BY ALL
),
z AS (SELECT *, CASE WHEN r > 0 AND r < 1 THEN (k / n - r) / sqrt(r * (1 - r) / n) END AS z FROM b)
SELECT day, c, x, n, k, k / n, bn, r, z, coalesce(abs(z) > 3.29, false) FROM z
