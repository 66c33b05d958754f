-- uses: clean_page_views, clean_purchases
SELECT user_id, session_id, count(*) AS steps, avg(g % 60) AS avg_gap_minute_field, avg(g) AS avg_gap_minutes
FROM (SELECT *, CAST(floor(datediff('second', lag(browse_timestamp) OVER (PARTITION BY user_id, session_id ORDER BY browse_timestamp), browse_timestamp) / 60) AS BIGINT) AS g
      FROM clean_page_views v WHERE EXISTS (SELECT 1 FROM clean_purchases p WHERE p.user_id = v.user_id AND p.session_id = v.session_id))
GROUP BY 1, 2
