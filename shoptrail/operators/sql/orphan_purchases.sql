-- uses: clean_purchases, clean_page_views
SELECT * FROM clean_purchases p WHERE NOT EXISTS (
  SELECT 1 FROM clean_page_views v WHERE v.user_id = p.user_id AND v.session_id = p.session_id)
