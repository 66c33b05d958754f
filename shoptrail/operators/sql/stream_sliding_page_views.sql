-- uses: clean_page_views
SELECT time_bucket(INTERVAL 15 MINUTE, browse_timestamp) - (k * INTERVAL 15 MINUTE) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, browse_timestamp) - (k * INTERVAL 15 MINUTE) + INTERVAL 60 MINUTE AS window_end,
       page, count(*) AS views
FROM clean_page_views, range(4) r(k) GROUP BY 1, 2, 3
