-- uses: clean_page_views, clean_purchases
WITH seconds AS (SELECT user_id, transaction_timestamp, count(*) AS purchases FROM clean_purchases GROUP BY ALL),
cycles AS (SELECT *, lag(transaction_timestamp) OVER (PARTITION BY user_id ORDER BY transaction_timestamp) AS previous_purchase FROM seconds)
SELECT c.user_id, c.transaction_timestamp, any_value(c.purchases) AS purchases, any_value(c.previous_purchase) AS previous_purchase,
  count(v.user_id) AS views, count(DISTINCT v.session_id) AS sessions, min(v.browse_timestamp) AS first_view,
  (min({'at': v.browse_timestamp, 'page': v.page}) FILTER (v.user_id IS NOT NULL)).page AS first_page,
  (min({'at': -epoch(v.browse_timestamp), 'page': v.page}) FILTER (v.user_id IS NOT NULL)).page AS last_page
FROM cycles c LEFT JOIN clean_page_views v ON v.user_id = c.user_id AND v.browse_timestamp < c.transaction_timestamp
  AND (c.previous_purchase IS NULL OR v.browse_timestamp >= c.previous_purchase)
GROUP BY c.user_id, c.transaction_timestamp
