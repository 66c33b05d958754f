-- uses: clean_purchases
SELECT CAST(h.hour AS INTEGER) AS hour, count(p.user_id) AS purchases, count(*) FILTER (WHERE p."transaction" = 'A') AS a_count,
       count(*) FILTER (WHERE p."transaction" = 'B') AS b_count
FROM range(24) h(hour) LEFT JOIN clean_purchases p ON hour(p.transaction_timestamp) = h.hour GROUP BY 1
