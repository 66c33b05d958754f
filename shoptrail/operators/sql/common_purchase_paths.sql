-- uses: clean_page_views, time_to_purchase
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS BIGINT) AS rank, path, sessions FROM (
  SELECT path, count(*) AS sessions FROM (
    SELECT v.user_id, v.session_id, string_agg(v.page, '>' ORDER BY v.browse_timestamp) AS path
    FROM clean_page_views v JOIN time_to_purchase t USING (user_id, session_id)
    WHERE v.browse_timestamp < t.transaction_timestamp GROUP BY 1, 2)
  GROUP BY 1 ORDER BY sessions DESC, path LIMIT 20)
