-- uses: clean_page_views
SELECT page AS from_page, nxt AS to_page, count(*) AS transitions, count(DISTINCT (user_id, session_id)) AS sessions
FROM (SELECT *, lead(page) OVER (PARTITION BY user_id, session_id ORDER BY browse_timestamp) AS nxt FROM clean_page_views)
WHERE nxt IS NOT NULL GROUP BY 1, 2
