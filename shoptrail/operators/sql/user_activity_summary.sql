-- uses: clean_page_views, clean_purchases
SELECT user_id, count(DISTINCT session_id) AS sessions, sum(v) AS views, sum(p) AS purchases, min(t) AS first_seen, max(t) AS last_seen
FROM (SELECT user_id, session_id, browse_timestamp AS t, 1 AS v, 0 AS p FROM clean_page_views
      UNION ALL SELECT user_id, session_id, transaction_timestamp, 0, 1 FROM clean_purchases) GROUP BY 1
