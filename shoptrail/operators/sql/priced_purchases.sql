-- uses: clean_purchases, kept_arrivals, kept_basket_lines
WITH baskets AS (SELECT user_id, session_id, came, count(DISTINCT product) AS products, sum(quantity)::BIGINT AS items, sum(quantity * price_cents)::BIGINT AS value_cents FROM kept_basket_lines GROUP BY ALL)
SELECT p.*, coalesce(products, 0) AS products, coalesce(items, 0) AS items, coalesce(value_cents, 0) AS value_cents, a.channel, a.device
FROM clean_purchases p LEFT JOIN baskets b ON b.user_id = p.user_id AND b.session_id = p.session_id AND b.came = p.transaction_timestamp
ASOF LEFT JOIN kept_arrivals a ON a.user_id = p.user_id AND a.session_id = p.session_id AND a.came <= p.transaction_timestamp
