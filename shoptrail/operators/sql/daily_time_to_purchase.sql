-- uses: time_to_purchase
SELECT CAST(transaction_timestamp AS DATE) AS day, count(*) AS sessions, avg(date_diff_min) AS avg_minutes
FROM time_to_purchase GROUP BY 1
