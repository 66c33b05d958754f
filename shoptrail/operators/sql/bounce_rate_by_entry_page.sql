-- uses: clean_page_views
SELECT entry_page, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounces, count(*) FILTER (WHERE n = 1) / count(*) AS bounce_rate
FROM (SELECT arg_min(page, browse_timestamp) AS entry_page, count(*) AS n FROM clean_page_views GROUP BY user_id, session_id)
GROUP BY 1
