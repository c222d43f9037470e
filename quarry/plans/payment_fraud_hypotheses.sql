-- Fraud rates of all combinations of up to three attribute values against those with one condition less.
WITH p AS (
  SELECT DISTINCT event_id, is_fraud, merchant_category, cross_border, verification, currency, device
  FROM user_activity WHERE lower(event_type) = 'payment' AND is_fraud IS NOT NULL
),
t AS (
  SELECT is_fraud, coalesce('cross_border=' || cross_border::VARCHAR, 'cross_border') AS a,
         coalesce('currency=' || currency, 'currency') AS b, coalesce('device=' || device, 'device') AS c,
         coalesce('merchant_category=' || merchant_category, 'merchant_category') AS d,
         coalesce('verification=' || verification, 'verification') AS e
  FROM p
),
g AS (
  SELECT list_filter([a, b, c, d, e], lambda x: x IS NOT NULL) AS conditions, count(*) AS payments,
         count(*) FILTER (is_fraud = 1) AS frauds, count(*) FILTER (is_fraud = 1) / count(*) AS rate
  FROM t GROUP BY CUBE (a, b, c, d, e)
),
x AS (
  SELECT g.conditions, any_value(g.payments) AS payments, any_value(g.frauds) AS frauds, any_value(g.rate) AS rate,
         first(w.rate ORDER BY abs(g.rate - w.rate), w.rate DESC) AS expected
  FROM g JOIN g AS w ON len(w.conditions) = len(g.conditions) - 1 AND list_has_all(g.conditions, w.conditions)
  WHERE len(g.conditions) BETWEEN 1 AND 3 AND g.payments >= 30
  GROUP BY g.conditions
),
z AS (
  SELECT *, CASE WHEN expected IN (0, 1) THEN 0 ELSE (rate - expected) / sqrt(expected * (1 - expected) / payments) END AS z
  FROM x
)
SELECT row_number() OVER (ORDER BY abs(z) DESC, conditions) AS rank, conditions, payments, frauds, rate, expected, z
FROM z ORDER BY rank LIMIT 10
