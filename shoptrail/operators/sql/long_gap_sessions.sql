-- uses: clean_page_views
SELECT user_id, session_id, count(*) AS views, count(*) FILTER (WHERE g >= 1800) AS long_gaps, CAST(floor(max(g) / 60) AS BIGINT) AS max_gap_minutes
FROM (SELECT *, datediff('second', lag(browse_timestamp) OVER (PARTITION BY user_id, session_id ORDER BY browse_timestamp), browse_timestamp) AS g
      FROM clean_page_views) GROUP BY 1, 2 HAVING count(*) FILTER (WHERE g >= 1800) > 0
