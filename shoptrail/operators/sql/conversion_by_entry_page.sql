-- uses: clean_page_views, time_to_purchase
SELECT v.page AS entry_page, count(*) AS sessions, count(t.user_id) AS converted, count(t.user_id) / count(*) AS rate
FROM (SELECT * FROM clean_page_views QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY browse_timestamp) = 1) v
LEFT JOIN time_to_purchase t USING (user_id, session_id) GROUP BY 1
