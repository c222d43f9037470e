-- Share of payment amount by transaction status within each merchant category.
WITH p AS (
  SELECT DISTINCT event_id, merchant_category, txn_status, amount
  FROM user_activity WHERE lower(event_type) = 'payment'
),
g AS (
  SELECT merchant_category, txn_status, COUNT(*) AS events, COALESCE(SUM(amount), 0.0) AS total
  FROM p GROUP BY merchant_category, txn_status
)
SELECT merchant_category, txn_status, events, total,
       total / NULLIF(SUM(total) OVER (PARTITION BY merchant_category), 0) AS share
FROM g
