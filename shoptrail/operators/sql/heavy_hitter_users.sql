-- uses: clean_page_views
SELECT user_id, count(*) AS views FROM clean_page_views GROUP BY 1
HAVING count(*) > 0.01 * (SELECT count(*) FROM clean_page_views)
