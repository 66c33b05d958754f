-- uses: first_touch, last_touch, clean_page_views
SELECT f.user_id, f.session_id AS sess, f.browse_timestamp AS start_time, f.transaction_timestamp AS end_time,
       f.page AS start_page, l.page AS end_page,
       CAST(floor(datediff('second', f.browse_timestamp, f.transaction_timestamp) / 60) AS BIGINT) AS diff_time_min,
       (SELECT count(*) FROM clean_page_views v WHERE v.user_id = f.user_id AND v.session_id = f.session_id) AS steps
FROM first_touch f JOIN last_touch l USING (user_id, session_id)
