-- uses: clean_page_views, clean_purchases
SELECT v.*, coalesce(p.n, 0) AS purchases FROM (
  SELECT user_id, session_id, count(*) AS views, min(browse_timestamp) AS first_view, max(browse_timestamp) AS last_view,
         datediff('second', min(browse_timestamp), max(browse_timestamp)) AS duration_seconds, count(DISTINCT page) AS distinct_pages
  FROM clean_page_views GROUP BY 1, 2) v
LEFT JOIN (SELECT user_id, session_id, count(*) AS n FROM clean_purchases GROUP BY 1, 2) p USING (user_id, session_id)
