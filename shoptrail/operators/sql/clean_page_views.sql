-- uses: checked_page_views
SELECT u AS user_id, s AS session_id, make_timestamp(e * 1000000) AS browse_timestamp, min(v) AS page
FROM checked_page_views WHERE reason IS NULL GROUP BY 1, 2, 3
