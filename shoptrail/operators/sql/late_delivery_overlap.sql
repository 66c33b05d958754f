-- uses: clean_page_views, clean_purchases
WITH late_v AS (
  SELECT upper("user") AS user_id, upper(session_id) AS session_id, e, min(upper(page)) AS page
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS e FROM late_page_views)
  WHERE nullif("user", '') IS NOT NULL AND nullif(session_id, '') IS NOT NULL AND nullif(page, '') IS NOT NULL AND e IS NOT NULL
    AND e BETWEEN -62135596800 AND 253402300799 AND regexp_matches(upper("user"), '^U[0-9]') AND regexp_matches(upper(session_id), '^S[0-9]')
    AND regexp_matches(upper(page), '^PAGE0*(10|[1-9])(\.[0-9]*)?[ \t\n\x0B\f\r]*(PAGE.*)?$')
  GROUP BY 1, 2, 3),
late_p AS (
  SELECT upper("user") AS user_id, upper(session_id) AS session_id, e, min(upper("transaction")) AS "transaction"
  FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS e FROM late_purchases)
  WHERE nullif("user", '') IS NOT NULL AND nullif(session_id, '') IS NOT NULL AND nullif("transaction", '') IS NOT NULL AND e IS NOT NULL
    AND e BETWEEN -62135596800 AND 253402300799 AND regexp_matches(upper("user"), '^U[0-9]') AND regexp_matches(upper(session_id), '^S[0-9]')
    AND upper("transaction") IN ('A', 'B')
  GROUP BY 1, 2, 3)
SELECT 'page_views' AS log, (SELECT count(*) FROM late_page_views) AS late_rows,
  (SELECT count(*) FROM late_page_views l WHERE EXISTS (SELECT 1 FROM page_views f WHERE f."user" IS NOT DISTINCT FROM l."user"
     AND f.session_id IS NOT DISTINCT FROM l.session_id AND f."timestamp" IS NOT DISTINCT FROM l."timestamp" AND f.page IS NOT DISTINCT FROM l.page)) AS resent,
  (SELECT count(*) FROM late_v l WHERE NOT EXISTS (SELECT 1 FROM clean_page_views c WHERE c.user_id = l.user_id AND c.session_id = l.session_id
     AND c.browse_timestamp = make_timestamp(l.e * 1000000))) AS new_keys,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, session_id FROM late_v) l WHERE EXISTS (SELECT 1 FROM clean_page_views c
     WHERE c.user_id = l.user_id AND c.session_id = l.session_id)) AS known_sessions
UNION ALL
SELECT 'purchases', (SELECT count(*) FROM late_purchases),
  (SELECT count(*) FROM late_purchases l WHERE EXISTS (SELECT 1 FROM purchases f WHERE f."user" IS NOT DISTINCT FROM l."user"
     AND f.session_id IS NOT DISTINCT FROM l.session_id AND f."timestamp" IS NOT DISTINCT FROM l."timestamp" AND f."transaction" IS NOT DISTINCT FROM l."transaction")),
  (SELECT count(*) FROM late_p l WHERE NOT EXISTS (SELECT 1 FROM clean_purchases c WHERE c.user_id = l.user_id AND c.session_id = l.session_id
     AND c.transaction_timestamp = make_timestamp(l.e * 1000000))),
  (SELECT count(*) FROM (SELECT DISTINCT user_id, session_id FROM late_p) l WHERE EXISTS (SELECT 1 FROM clean_purchases c
     WHERE c.user_id = l.user_id AND c.session_id = l.session_id))
