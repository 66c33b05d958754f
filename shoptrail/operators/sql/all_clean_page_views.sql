-- Both page-view deliveries cleaned together.
SELECT upper("user") AS user_id, upper(session_id) AS session_id, make_timestamp(e * 1000000) AS browse_timestamp, min(upper(page)) AS page
FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS e
      FROM (SELECT * FROM page_views UNION ALL SELECT * FROM late_page_views))
WHERE nullif("user", '') IS NOT NULL AND nullif(session_id, '') IS NOT NULL AND nullif(page, '') IS NOT NULL AND e IS NOT NULL
  AND e BETWEEN -62135596800 AND 253402300799 AND regexp_matches(upper("user"), '^U[0-9]')
  AND regexp_matches(upper(session_id), '^S[0-9]')
  AND regexp_matches(upper(page), '^PAGE0*(10|[1-9])(\.[0-9]*)?[ \t\n\x0B\f\r]*(PAGE.*)?$')
GROUP BY 1, 2, 3
