-- uses: clean_page_views
SELECT m.user_id, arg_min(m.minute, (-m.n, m.minute)) AS peak_minute, max(m.n) AS peak_views,
       (SELECT count(*) FROM clean_page_views v WHERE v.user_id = m.user_id) AS views,
       (SELECT count(DISTINCT session_id) FROM clean_page_views v WHERE v.user_id = m.user_id) AS sessions
FROM (SELECT user_id, date_trunc('minute', browse_timestamp) AS minute, count(*) AS n FROM clean_page_views GROUP BY 1, 2) m
GROUP BY 1 HAVING max(m.n) > 30
