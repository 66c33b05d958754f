-- uses: clean_page_views
SELECT time_bucket(INTERVAL 1 HOUR, browse_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, browse_timestamp) + INTERVAL 1 HOUR AS window_end, page, count(*) AS views
FROM clean_page_views GROUP BY 1, 2, 3
