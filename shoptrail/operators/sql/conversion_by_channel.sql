-- uses: clean_page_views, priced_purchases, kept_arrivals
WITH firsts AS (SELECT user_id, session_id, min({'came': came, 'channel': channel, 'device': device}) AS a FROM kept_arrivals GROUP BY ALL),
bought AS (SELECT user_id, session_id, count(*) AS purchases, sum(value_cents) AS value_cents, count(*) FILTER (products > 0) AS baskets FROM priced_purchases GROUP BY ALL),
sessions AS (SELECT coalesce(a.channel, '(none)') AS channel, coalesce(a.device, '(none)') AS device, b.purchases, b.value_cents, b.baskets
  FROM (SELECT DISTINCT user_id, session_id FROM clean_page_views) LEFT JOIN firsts USING (user_id, session_id) LEFT JOIN bought b USING (user_id, session_id))
SELECT channel, device, count(*) AS sessions, count(purchases) AS buying_sessions, count(purchases) / count(*) AS rate, coalesce(sum(purchases), 0)::BIGINT AS purchases,
  coalesce(sum(value_cents), 0)::BIGINT AS value_cents, sum(value_cents) / nullif(sum(baskets), 0) AS avg_value_cents
FROM sessions GROUP BY channel, device
