-- uses: first_touch
SELECT * FROM (
  SELECT *, round(datediff('second', browse_timestamp, transaction_timestamp) / 60.0, 2) AS date_diff_min FROM first_touch)
WHERE date_diff_min > 0 AND date_diff_min < 1440
