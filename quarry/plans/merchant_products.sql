-- Distinct products per site with the price split into currency and amount.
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
)
SELECT * FROM products
