SELECT page AS raw_page, count(*) AS "rows",
  CASE WHEN regexp_matches(upper(page), '^PAGE0*(10|[1-9])(\.[0-9]*)?[ \t\n\x0B\f\r]*(PAGE.*)?$') THEN upper(page) END AS label,
  CASE WHEN regexp_matches(upper(page), '^PAGE0*(10|[1-9])(\.[0-9]*)?[ \t\n\x0B\f\r]*(PAGE.*)?$')
       THEN CAST(regexp_extract(upper(page), '^PAGE0*([0-9]+)', 1) AS INTEGER) END AS page_number
FROM page_views WHERE page IS NOT NULL GROUP BY page
