-- How the keys of cust_profile_src and cust_profile_trg pair up, one row per side.
WITH s AS (SELECT cust_ref_id AS k, COUNT(*) AS n FROM cust_profile_src GROUP BY cust_ref_id),
t AS (SELECT cust_ref_id AS k, COUNT(*) AS n FROM cust_profile_trg GROUP BY cust_ref_id),
pairs AS (SELECT COALESCE(SUM(s.n * t.n), 0) AS pairs FROM s JOIN t ON s.k = t.k)
SELECT 'src' AS side, (SELECT COUNT(*) FROM cust_profile_src) AS rows,
       (SELECT COUNT(*) FROM cust_profile_src WHERE cust_ref_id IS NULL) AS null_keys,
       (SELECT COUNT(*) FROM s WHERE k IS NOT NULL) AS distinct_keys,
       (SELECT COUNT(*) FROM s WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
       (SELECT COUNT(*) FROM s WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM t WHERE k IS NOT NULL)) AS unmatched_keys,
       CAST(pairs AS BIGINT) AS pairs
FROM pairs
UNION ALL
SELECT 'trg', (SELECT COUNT(*) FROM cust_profile_trg),
       (SELECT COUNT(*) FROM cust_profile_trg WHERE cust_ref_id IS NULL),
       (SELECT COUNT(*) FROM t WHERE k IS NOT NULL),
       (SELECT COUNT(*) FROM t WHERE k IS NOT NULL AND n > 1),
       (SELECT COUNT(*) FROM t WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM s WHERE k IS NOT NULL)),
       CAST(pairs AS BIGINT)
FROM pairs
