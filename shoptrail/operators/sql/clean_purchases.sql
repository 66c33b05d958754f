-- uses: checked_purchases
SELECT u AS user_id, s AS session_id, make_timestamp(e * 1000000) AS transaction_timestamp, min(v) AS "transaction"
FROM checked_purchases WHERE reason IS NULL GROUP BY 1, 2, 3
