-- Each lowest price of a site and product against the median of the other sites.
WITH e AS (
  SELECT website_url, p.name AS name, p.vendor AS vendor, p.price AS price
  FROM (SELECT website_url, unnest(result.products) AS p FROM scrape_results WHERE result IS NOT NULL)
),
g AS (
  SELECT website_url, name, vendor, price, COUNT(*) AS occurrences,
         regexp_replace(price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
  FROM e GROUP BY website_url, name, vendor, price
),
products AS (
  SELECT website_url, name, vendor, price,
         CASE WHEN regexp_full_match(t, '([\p{L}.]+)\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)')
              THEN regexp_extract(t, '^([\p{L}.]+)\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)$', 1) END AS currency,
         CASE WHEN regexp_full_match(t, '([\p{L}.]+)\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)')
              THEN TRY_CAST(replace(regexp_extract(t, '^([\p{L}.]+)\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)$', 2), ',', '') AS DECIMAL(18,2)) END AS amount,
         occurrences
  FROM g
),
s AS (
  SELECT website_url, lower(regexp_replace(name, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name,
         lower(regexp_replace(vendor, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS vendor, currency, min(amount) AS price
  FROM products WHERE amount IS NOT NULL GROUP BY ALL HAVING name <> '' AND vendor <> ''
),
m AS (
  SELECT s.website_url, s.name, s.vendor, s.currency, any_value(s.price) AS price, count(o.price) AS other_sites,
         median(o.price::DOUBLE) AS market_price
  FROM s LEFT JOIN s AS o ON o.name = s.name AND o.vendor = s.vendor AND o.currency = s.currency
    AND o.website_url IS DISTINCT FROM s.website_url
  GROUP BY s.website_url, s.name, s.vendor, s.currency
)
SELECT *, price::DOUBLE / nullif(market_price, 0) AS ratio, coalesce(price::DOUBLE / nullif(market_price, 0) <= 0.3, false)
FROM m
