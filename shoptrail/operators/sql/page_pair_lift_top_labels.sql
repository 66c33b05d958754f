-- uses: clean_page_views
SELECT 'PAGE' || a.number AS page_a, 'PAGE' || b.number AS page_b, count(*) AS sessions,
       CAST(count(*) AS DOUBLE) * any_value(s.sessions) / (CAST(any_value(pa.sessions) AS DOUBLE) * any_value(pb.sessions)) AS lift
FROM (SELECT DISTINCT user_id, session_id, CAST(regexp_extract(page, '([0-9]+)', 1) AS INTEGER) AS number FROM clean_page_views) a
JOIN (SELECT DISTINCT user_id, session_id, CAST(regexp_extract(page, '([0-9]+)', 1) AS INTEGER) AS number FROM clean_page_views) b
  ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.number < b.number
JOIN (SELECT CAST(regexp_extract(page, '([0-9]+)', 1) AS INTEGER) AS number, count(DISTINCT (user_id, session_id)) AS sessions FROM clean_page_views GROUP BY 1) pa ON pa.number = a.number
JOIN (SELECT CAST(regexp_extract(page, '([0-9]+)', 1) AS INTEGER) AS number, count(DISTINCT (user_id, session_id)) AS sessions FROM clean_page_views GROUP BY 1) pb ON pb.number = b.number
CROSS JOIN (SELECT count(DISTINCT (user_id, session_id)) AS sessions FROM clean_page_views) s
GROUP BY a.number, b.number
