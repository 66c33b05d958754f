-- uses: clean_purchases
SELECT user_id, session_id, count(*) AS purchases, count(*) FILTER (WHERE "transaction" = 'A') AS a_count,
       count(*) FILTER (WHERE "transaction" = 'B') AS b_count, min(transaction_timestamp) AS first_purchase,
       max(transaction_timestamp) AS last_purchase
FROM clean_purchases GROUP BY 1, 2 HAVING count(*) >= 2
