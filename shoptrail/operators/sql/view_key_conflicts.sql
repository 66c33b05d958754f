-- uses: checked_page_views
SELECT u AS user_id, s AS session_id, make_timestamp(e * 1000000) AS browse_timestamp,
       count(*) AS "rows", count(DISTINCT v) AS pages, min(v) AS kept_page
FROM checked_page_views WHERE reason IS NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT v) >= 2
