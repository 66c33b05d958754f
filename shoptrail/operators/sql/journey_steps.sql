-- uses: session_journeys
SELECT *, CAST(floor(datediff('second', previous_timestamp, browse_timestamp) / 60) AS BIGINT) % 60 AS gap_minute_field,
       CAST(floor(datediff('second', previous_timestamp, browse_timestamp) / 60) AS BIGINT) AS gap_minutes
FROM (SELECT *, CAST(rank() OVER w AS BIGINT) AS step, lag(browse_timestamp) OVER w AS previous_timestamp
      FROM session_journeys WINDOW w AS (PARTITION BY user_id, session_id, transaction_timestamp ORDER BY browse_timestamp))
