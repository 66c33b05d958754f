SELECT user_id, session_id, came, kept.channel AS channel, kept.device AS device FROM (
  SELECT upper("user") AS user_id, upper(session_id) AS session_id, TIMESTAMP '1970-01-01' + to_seconds(CAST(TRY_CAST("timestamp" AS BIGINT) AS DOUBLE)) AS came,
    min({'a': nullif(channel, '') IS NULL, 'channel': lower(nullif(channel, '')), 'b': nullif(device, '') IS NULL, 'device': lower(nullif(device, ''))}) AS kept
  FROM arrivals
  WHERE regexp_full_match("timestamp", '[+-]?[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) BETWEEN -62135596800 AND 253402300799
    AND regexp_matches(upper("user"), '^U[0-9]') AND regexp_matches(upper(session_id), '^S[0-9]')
  GROUP BY ALL)
