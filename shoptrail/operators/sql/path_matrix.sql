-- uses: purchase_paths
SELECT start_page, end_page, count(*) AS sessions, avg(diff_time_min) AS avg_minutes, avg(steps) AS avg_steps
FROM purchase_paths GROUP BY 1, 2
