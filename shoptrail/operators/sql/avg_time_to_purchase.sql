-- uses: time_to_purchase
SELECT CAST(floor((2 * sum(CAST(round(date_diff_min * 100) AS BIGINT)) + count(*)) / (2.0 * count(*))) / 100.0 AS DOUBLE)
       AS time_spend_minutes FROM time_to_purchase
