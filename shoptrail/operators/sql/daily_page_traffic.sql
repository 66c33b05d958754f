-- uses: clean_page_views
SELECT CAST(browse_timestamp AS DATE) AS day, page, count(*) AS views, count(DISTINCT (user_id, session_id)) AS sessions,
       count(DISTINCT user_id) AS users FROM clean_page_views GROUP BY 1, 2
