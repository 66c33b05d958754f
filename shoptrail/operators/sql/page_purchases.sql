-- uses: last_touch
SELECT page AS page_num, count(DISTINCT session_id) AS transactions FROM last_touch GROUP BY 1
