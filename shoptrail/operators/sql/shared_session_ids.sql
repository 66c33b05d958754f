-- uses: clean_page_views, clean_purchases
SELECT session_id, count(DISTINCT user_id) AS users, sum(v) AS views, sum(p) AS purchases
FROM (SELECT session_id, user_id, 1 AS v, 0 AS p FROM clean_page_views UNION ALL SELECT session_id, user_id, 0, 1 FROM clean_purchases)
GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
