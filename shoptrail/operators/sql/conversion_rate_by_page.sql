-- uses: clean_page_views, clean_purchases
SELECT page, count(*) AS sessions, count(*) FILTER (WHERE b) AS buying_sessions, count(*) FILTER (WHERE b) / count(*) AS rate
FROM (SELECT DISTINCT v.page, v.user_id, v.session_id,
        EXISTS (SELECT 1 FROM clean_purchases p WHERE p.user_id = v.user_id AND p.session_id = v.session_id) AS b
      FROM clean_page_views v) GROUP BY 1
