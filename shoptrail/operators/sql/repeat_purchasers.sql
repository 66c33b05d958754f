-- uses: clean_purchases
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS purchases, min(transaction_timestamp) AS first_purchase,
       max(transaction_timestamp) AS last_purchase FROM clean_purchases GROUP BY 1 HAVING count(DISTINCT session_id) >= 2
