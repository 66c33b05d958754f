-- uses: clean_page_views, clean_purchases
SELECT exit_page, count(*) AS sessions FROM (
  SELECT user_id, session_id, arg_max(page, browse_timestamp) AS exit_page FROM clean_page_views GROUP BY 1, 2) v
WHERE NOT EXISTS (SELECT 1 FROM clean_purchases p WHERE p.user_id = v.user_id AND p.session_id = v.session_id)
GROUP BY 1
