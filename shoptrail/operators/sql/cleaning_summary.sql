-- uses: checked_page_views, checked_purchases, clean_page_views, clean_purchases
SELECT 'page_views' AS log, count(*) AS raw_rows,
  count(*) FILTER (WHERE reason = 'null_field') AS null_field, count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
  count(*) FILTER (WHERE reason = 'bad_user') AS bad_user, count(*) FILTER (WHERE reason = 'bad_session') AS bad_session,
  count(*) FILTER (WHERE reason = 'bad_page') AS bad_value,
  count(*) FILTER (WHERE reason IS NULL) - (SELECT count(*) FROM clean_page_views) AS duplicates,
  (SELECT count(*) FROM clean_page_views) AS kept
FROM checked_page_views
UNION ALL
SELECT 'purchases', count(*),
  count(*) FILTER (WHERE reason = 'null_field'), count(*) FILTER (WHERE reason = 'bad_time'),
  count(*) FILTER (WHERE reason = 'bad_user'), count(*) FILTER (WHERE reason = 'bad_session'),
  count(*) FILTER (WHERE reason = 'bad_kind'),
  count(*) FILTER (WHERE reason IS NULL) - (SELECT count(*) FROM clean_purchases),
  (SELECT count(*) FROM clean_purchases)
FROM checked_purchases
