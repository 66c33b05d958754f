-- uses: checked_page_views
SELECT "user", session_id, "timestamp", page, reason FROM checked_page_views WHERE reason IS NOT NULL
