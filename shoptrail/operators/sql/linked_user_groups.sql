-- uses: clean_page_views, clean_purchases
WITH RECURSIVE pairs AS (SELECT user_id, session_id FROM clean_page_views UNION SELECT user_id, session_id FROM clean_purchases),
links AS (SELECT a.user_id AS one, b.user_id AS other FROM pairs a JOIN pairs b USING (session_id) WHERE a.user_id <> b.user_id),
reach(user_id, other) AS (SELECT DISTINCT user_id, user_id FROM pairs UNION SELECT r.user_id, l.other FROM reach r JOIN links l ON l.one = r.other),
groups AS (SELECT user_id, min(other) AS group_id FROM reach GROUP BY user_id),
sizes AS (SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT session_id) AS group_sessions FROM groups JOIN pairs USING (user_id) GROUP BY group_id)
SELECT user_id, group_id, group_users, group_sessions FROM groups JOIN sizes USING (group_id)
