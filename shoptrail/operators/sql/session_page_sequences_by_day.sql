-- uses: clean_page_views, clean_purchases
SELECT user_id, session_id, browse_timestamp::DATE AS day, list(page ORDER BY browse_timestamp) AS pages,
  min(browse_timestamp) AS first_view, max(browse_timestamp) AS last_view,
  (user_id, session_id) IN (SELECT (user_id, session_id) FROM clean_purchases) AS purchased
FROM clean_page_views GROUP BY ALL
