-- Typed scan of the raw page views.
SELECT nullif("user", '') AS "user", nullif(session_id, '') AS session_id,
       CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS "timestamp",
       nullif(page, '') AS page
FROM page_views
