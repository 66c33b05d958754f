-- uses: clean_page_views, last_touch
SELECT page_num, visited, popularity, transactions,
       CAST(row_number() OVER (ORDER BY TRY_CAST(nullif(regexp_extract(page_num, '([0-9]+)', 1), '') AS DECIMAL(38,0)) NULLS LAST, page_num) AS BIGINT) AS position
FROM (SELECT v.page AS page_num, count(DISTINCT v.user_id) AS visited, count(DISTINCT v.session_id) AS popularity,
             coalesce(max(t.transactions), 0) AS transactions
      FROM clean_page_views v LEFT JOIN (SELECT page, count(DISTINCT session_id) AS transactions FROM last_touch GROUP BY 1) t
      ON v.page = t.page GROUP BY 1)
