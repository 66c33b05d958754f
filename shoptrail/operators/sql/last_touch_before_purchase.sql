-- uses: clean_page_views, clean_purchases
SELECT * FROM (
  SELECT p.user_id, p.session_id, v.browse_timestamp, v.page, p.transaction_timestamp, p."transaction",
         round(datediff('second', v.browse_timestamp, p.transaction_timestamp) / 60.0, 2) AS date_diff_last_page
  FROM clean_purchases p ASOF JOIN clean_page_views v
    ON p.user_id = v.user_id AND p.session_id = v.session_id AND p.transaction_timestamp > v.browse_timestamp)
WHERE date_diff_last_page > 0 AND date_diff_last_page < 1440
