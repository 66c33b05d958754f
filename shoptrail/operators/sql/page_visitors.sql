-- uses: clean_page_views
SELECT page AS page_num, count(DISTINCT user_id) AS visited FROM clean_page_views GROUP BY 1
