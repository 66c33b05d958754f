SELECT DISTINCT upper("user") AS user_id, upper(session_id) AS session_id, TIMESTAMP '1970-01-01' + to_seconds(CAST(TRY_CAST("timestamp" AS BIGINT) AS DOUBLE)) AS came,
  upper(product) AS product, TRY_CAST(quantity AS BIGINT) AS quantity, TRY_CAST(price_cents AS BIGINT) AS price_cents
FROM basket_lines
WHERE regexp_full_match("timestamp", '[+-]?[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) BETWEEN -62135596800 AND 253402300799
  AND regexp_matches(upper("user"), '^U[0-9]') AND regexp_matches(upper(session_id), '^S[0-9]') AND regexp_full_match(upper(product), 'P[0-9]+')
  AND regexp_full_match(quantity, '[+-]?[0-9]+') AND TRY_CAST(quantity AS BIGINT) BETWEEN 1 AND 1000000
  AND regexp_full_match(price_cents, '[+-]?[0-9]+') AND TRY_CAST(price_cents AS BIGINT) BETWEEN 1 AND 1000000
