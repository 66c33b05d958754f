-- uses: quarantine_page_views
SELECT * FROM quarantine_page_views
