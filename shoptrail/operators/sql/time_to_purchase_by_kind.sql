-- uses: time_to_purchase
SELECT "transaction", count(*) AS sessions, avg(date_diff_min) AS avg_minutes, min(date_diff_min) AS min_minutes,
       max(date_diff_min) AS max_minutes FROM time_to_purchase GROUP BY 1
