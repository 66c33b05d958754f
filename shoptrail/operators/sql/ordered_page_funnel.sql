-- uses: clean_page_views
WITH s1 AS (SELECT user_id, session_id, min(browse_timestamp) AS t FROM clean_page_views WHERE page = 'PAGE1' GROUP BY 1, 2),
s2 AS (SELECT v.user_id, v.session_id, min(v.browse_timestamp) AS t FROM clean_page_views v JOIN s1 USING (user_id, session_id)
       WHERE v.page = 'PAGE5' AND v.browse_timestamp > s1.t GROUP BY 1, 2),
s3 AS (SELECT v.user_id, v.session_id, min(v.browse_timestamp) AS t FROM clean_page_views v JOIN s2 USING (user_id, session_id)
       WHERE v.page = 'PAGE9' AND v.browse_timestamp > s2.t GROUP BY 1, 2)
SELECT 1 AS step, 'PAGE1' AS page, count(*) AS sessions FROM s1
UNION ALL SELECT 2, 'PAGE5', count(*) FROM s2
UNION ALL SELECT 3, 'PAGE9', count(*) FROM s3
