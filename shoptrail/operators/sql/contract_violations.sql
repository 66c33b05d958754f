-- uses: clean_page_views, unattributed_purchases, session_journeys, first_touch, time_to_purchase, last_touch
WITH t AS (
  SELECT 'user_browsing' AS table_name, user_id, session_id, browse_timestamp, page, NULL::TIMESTAMP AS transaction_timestamp,
         NULL::VARCHAR AS "transaction", NULL::DOUBLE AS extra FROM clean_page_views
  UNION ALL SELECT 'user_transactions', user_id, session_id, NULL, NULL, transaction_timestamp, "transaction", NULL FROM unattributed_purchases
  UNION ALL SELECT 'user_total_journey', *, NULL FROM session_journeys
  UNION ALL SELECT 'user_journey_to_buy_visited', *, NULL FROM first_touch
  UNION ALL SELECT 'time_spend_per_ses', * FROM time_to_purchase
  UNION ALL SELECT 'end_transactions', * FROM last_touch),
cols AS (SELECT * FROM (VALUES
  ('user_browsing', 'user_id', 1, 1), ('user_browsing', 'session_id', 2, 1), ('user_browsing', 'browse_timestamp', 3, 0), ('user_browsing', 'page', 4, 1),
  ('user_transactions', 'user_id', 1, 1), ('user_transactions', 'session_id', 2, 1), ('user_transactions', 'transaction_timestamp', 5, 0), ('user_transactions', 'transaction', 6, 1),
  ('user_total_journey', 'user_id', 1, 1), ('user_total_journey', 'session_id', 2, 1), ('user_total_journey', 'browse_timestamp', 3, 0), ('user_total_journey', 'page', 4, 1), ('user_total_journey', 'transaction_timestamp', 5, 0), ('user_total_journey', 'transaction', 6, 1),
  ('user_journey_to_buy_visited', 'user_id', 1, 1), ('user_journey_to_buy_visited', 'session_id', 2, 1), ('user_journey_to_buy_visited', 'browse_timestamp', 3, 0), ('user_journey_to_buy_visited', 'page', 4, 1), ('user_journey_to_buy_visited', 'transaction_timestamp', 5, 0), ('user_journey_to_buy_visited', 'transaction', 6, 1),
  ('time_spend_per_ses', 'user_id', 1, 1), ('time_spend_per_ses', 'session_id', 2, 1), ('time_spend_per_ses', 'browse_timestamp', 3, 0), ('time_spend_per_ses', 'page', 4, 1), ('time_spend_per_ses', 'transaction_timestamp', 5, 0), ('time_spend_per_ses', 'transaction', 6, 1), ('time_spend_per_ses', 'date_diff_min', 7, 0),
  ('end_transactions', 'user_id', 1, 1), ('end_transactions', 'session_id', 2, 1), ('end_transactions', 'browse_timestamp', 3, 0), ('end_transactions', 'page', 4, 1), ('end_transactions', 'transaction_timestamp', 5, 0), ('end_transactions', 'transaction', 6, 1), ('end_transactions', 'date_diff_last_page', 7, 0)
  ) v(table_name, column_name, pos, is_string)),
vals AS (
  SELECT c.table_name, c.column_name, c.is_string,
    CASE c.pos WHEN 1 THEN t.user_id WHEN 2 THEN t.session_id WHEN 4 THEN t.page WHEN 6 THEN t."transaction" END AS s,
    CASE c.pos WHEN 3 THEN t.browse_timestamp IS NULL WHEN 5 THEN t.transaction_timestamp IS NULL WHEN 7 THEN t.extra IS NULL
               WHEN 1 THEN t.user_id IS NULL WHEN 2 THEN t.session_id IS NULL WHEN 4 THEN t.page IS NULL ELSE t."transaction" IS NULL END AS is_null
  FROM cols c JOIN t USING (table_name))
SELECT c.table_name, 'not_null' AS rule, c.column_name, coalesce(sum(CASE WHEN v.is_null THEN 1 ELSE 0 END), 0)::BIGINT AS violations
FROM cols c LEFT JOIN vals v USING (table_name, column_name) GROUP BY 1, 2, 3
UNION ALL
SELECT c.table_name, 'max_length', c.column_name, coalesce(sum(CASE WHEN length(v.s) > 50 THEN 1 ELSE 0 END), 0)::BIGINT
FROM cols c LEFT JOIN vals v USING (table_name, column_name) WHERE c.is_string = 1 GROUP BY 1, 2, 3
UNION ALL
SELECT tn, 'primary_key', CASE WHEN tn = 'user_transactions' THEN 'user_id,session_id,transaction_timestamp' ELSE 'user_id,session_id,browse_timestamp' END,
       (SELECT count(*) FROM (SELECT 1 FROM t WHERE t.table_name = tn
         GROUP BY user_id, session_id, CASE WHEN tn = 'user_transactions' THEN transaction_timestamp ELSE browse_timestamp END HAVING count(*) > 1))
FROM (SELECT DISTINCT table_name AS tn FROM cols)
