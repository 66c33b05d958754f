-- uses: clean_purchases
SELECT user_id, count(*) + 1 AS purchases, avg(g) / 3600.0 AS avg_interval_hours, min(g) AS min_interval_seconds, max(g) AS max_interval_seconds
FROM (SELECT user_id, datediff('second', lag(transaction_timestamp) OVER (PARTITION BY user_id ORDER BY transaction_timestamp), transaction_timestamp) AS g
      FROM clean_purchases) WHERE g IS NOT NULL GROUP BY 1
