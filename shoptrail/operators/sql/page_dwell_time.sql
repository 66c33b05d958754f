-- uses: clean_page_views
SELECT page, count(*) AS views_with_next, avg(d) AS avg_dwell_seconds, max(d) AS max_dwell_seconds
FROM (SELECT page, datediff('second', browse_timestamp, lead(browse_timestamp) OVER (PARTITION BY user_id, session_id ORDER BY browse_timestamp)) AS d
      FROM clean_page_views) WHERE d IS NOT NULL GROUP BY 1
