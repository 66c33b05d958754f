-- uses: clean_page_views
SELECT page AS page_num, count(DISTINCT session_id) AS popularity FROM clean_page_views GROUP BY 1
