-- uses: last_touch
SELECT page, count(*) FILTER (WHERE "transaction" IN ('A', 'B')) AS sessions, count(*) FILTER (WHERE "transaction" = 'A') AS a_sessions,
       count(*) FILTER (WHERE "transaction" = 'B') AS b_sessions FROM last_touch GROUP BY 1
