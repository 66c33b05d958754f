-- uses: priced_purchases, kept_arrivals
WITH seconds AS (SELECT user_id, transaction_timestamp AS t, count(*) AS purchases, sum(value_cents) AS value_cents FROM priced_purchases GROUP BY ALL),
cycles AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS since FROM seconds),
touches AS (SELECT c.user_id, c.t, c.purchases, c.value_cents, coalesce(a.channel, '(none)') AS channel, count(*) OVER (PARTITION BY c.user_id, c.t) AS touches
  FROM cycles c LEFT JOIN kept_arrivals a ON a.user_id = c.user_id AND a.came <= c.t AND (c.since IS NULL OR a.came > c.since)),
credits AS (SELECT channel, sum(purchases / touches) AS purchases, sum(value_cents / touches) AS value_cents FROM touches GROUP BY channel),
counts AS (SELECT coalesce(channel, '(none)') AS channel, count(*) AS arrivals FROM kept_arrivals GROUP BY 1)
SELECT channel, coalesce(arrivals, 0) AS arrivals, coalesce(purchases, 0) AS purchases, coalesce(value_cents, 0) AS value_cents FROM counts FULL JOIN credits USING (channel)
