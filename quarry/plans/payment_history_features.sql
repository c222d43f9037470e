-- Every payment with what its user's other payments, happened and arrived before, told at that time.
WITH p AS (
  SELECT DISTINCT event_id, user_id, ts, ingest_ts, amount, txn_status, merchant_category, is_fraud
  FROM user_activity WHERE lower(event_type) = 'payment'
)
SELECT p.event_id, any_value(p.user_id), any_value(p.ts), any_value(p.is_fraud),
       count(*) FILTER (q.ts >= p.ts - INTERVAL 1 HOUR),
       count(*) FILTER (q.ts >= p.ts - INTERVAL 24 HOUR),
       count(*) FILTER (q.ts >= p.ts - INTERVAL 720 HOUR),
       count(*) FILTER (q.ts >= p.ts - INTERVAL 24 HOUR AND q.txn_status = 'declined'),
       sum(q.amount::DECIMAL(28, 6)) FILTER (q.ts >= p.ts - INTERVAL 720 HOUR)::DOUBLE
         / nullif(count(q.amount) FILTER (q.ts >= p.ts - INTERVAL 720 HOUR), 0),
       (epoch_us(any_value(p.ts)) - epoch_us(max(q.ts))) / 1e6,
       count(*) FILTER (q.event_id IS NOT NULL AND q.merchant_category IS NOT DISTINCT FROM p.merchant_category) = 0
FROM p LEFT JOIN p AS q ON q.user_id = p.user_id AND q.ts < p.ts AND q.ingest_ts <= p.ts
GROUP BY p.event_id
