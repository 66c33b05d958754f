-- uses: clean_page_views, clean_purchases
SELECT v.user_id, v.session_id, v.browse_timestamp, v.page, p.transaction_timestamp, p."transaction"
FROM clean_page_views v JOIN clean_purchases p USING (user_id, session_id)
