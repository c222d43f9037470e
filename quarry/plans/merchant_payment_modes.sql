-- Sites listing each payment mode in their latest completed scrape.
WITH s AS (
  SELECT *,
         COUNT(*) OVER (PARTITION BY website_url) AS requests,
         ROW_NUMBER() OVER (PARTITION BY website_url ORDER BY requested_at DESC, request_id DESC) AS rn,
         lower(status) = 'completed' AND result IS NOT NULL AS done
  FROM scrape_results
),
c AS (
  SELECT * FROM s WHERE done
  QUALIFY ROW_NUMBER() OVER (PARTITION BY website_url ORDER BY requested_at DESC, request_id DESC) = 1
),
profile AS (
  SELECT l.website_url, l.requests, l.status AS last_status, c.requested_at AS last_completed_at,
         c.result.return_refund_policy AS return_refund_policy,
         list_sort(list_distinct(c.result.payment_mode)) AS payment_modes,
         c.result.contact_information.contact_page AS contact_page,
         CASE WHEN c.website_url IS NOT NULL THEN COALESCE(list_sort(map_keys(c.result.contact_information.social_media)), []) END AS social_networks,
         CAST(len(c.result.products) AS INTEGER) AS product_count
  FROM s l LEFT JOIN c ON l.website_url = c.website_url
  WHERE l.rn = 1
)
SELECT m AS payment_mode, COUNT(*) AS sites FROM (SELECT unnest(payment_modes) AS m FROM profile) GROUP BY m
