-- uses: first_touch
SELECT b.bucket, count(f.d) AS sessions FROM (VALUES ('negative'), ('same_second'), ('under_hour'), ('under_day'), ('day_or_more')) b(bucket)
LEFT JOIN (SELECT datediff('second', browse_timestamp, transaction_timestamp) AS d FROM first_touch) f
ON b.bucket = CASE WHEN f.d < 0 THEN 'negative' WHEN f.d = 0 THEN 'same_second' WHEN f.d < 3600 THEN 'under_hour'
                   WHEN f.d < 86400 THEN 'under_day' ELSE 'day_or_more' END
GROUP BY 1
