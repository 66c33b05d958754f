-- uses: clean_page_views, clean_purchases
SELECT v.user_id, v.session_id, v.browse_timestamp, v.page, p.transaction_timestamp, p."transaction"
FROM (SELECT * FROM clean_page_views QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY browse_timestamp) = 1) v
JOIN (SELECT * FROM clean_purchases QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY transaction_timestamp) = 1) p
USING (user_id, session_id)
