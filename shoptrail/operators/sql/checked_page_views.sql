-- Raw views with upper-cased columns, epoch seconds and the first failing check.
SELECT "user", session_id, "timestamp", page, upper(nullif("user", '')) AS u, upper(nullif(session_id, '')) AS s, e,
  upper(nullif(page, '')) AS v,
  CASE WHEN nullif("user", '') IS NULL OR nullif(session_id, '') IS NULL OR e IS NULL OR nullif(page, '') IS NULL THEN 'null_field'
       WHEN e NOT BETWEEN -62135596800 AND 253402300799 THEN 'bad_time'
       WHEN NOT regexp_matches(upper("user"), '^U[0-9]') THEN 'bad_user'
       WHEN NOT regexp_matches(upper(session_id), '^S[0-9]') THEN 'bad_session'
       WHEN NOT regexp_matches(upper(page), '^PAGE0*(10|[1-9])(\.[0-9]*)?[ \t\n\x0B\f\r]*(PAGE.*)?$') THEN 'bad_page'
  END AS reason
FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS e
      FROM page_views)
