-- uses: clean_purchases, time_to_purchase
SELECT * FROM clean_purchases p WHERE EXISTS (
  SELECT 1 FROM time_to_purchase t WHERE t.user_id = p.user_id AND t.session_id = p.session_id)
