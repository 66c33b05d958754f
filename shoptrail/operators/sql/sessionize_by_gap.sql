-- uses: clean_page_views
SELECT user_id, min(browse_timestamp) AS visit_start, max(browse_timestamp) AS visit_end, count(*) AS views,
       count(DISTINCT session_id) AS session_ids
FROM (SELECT *, sum(CASE WHEN g IS NULL OR g >= 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY browse_timestamp ROWS UNBOUNDED PRECEDING) AS visit
      FROM (SELECT *, datediff('second', lag(browse_timestamp) OVER (PARTITION BY user_id ORDER BY browse_timestamp), browse_timestamp) AS g
            FROM clean_page_views))
GROUP BY user_id, visit
