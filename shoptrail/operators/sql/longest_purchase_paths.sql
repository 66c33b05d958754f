-- uses: purchase_paths
SELECT CAST(row_number() OVER (ORDER BY diff_time_min DESC, user_id, sess) AS BIGINT) AS position, * FROM purchase_paths
