-- uses: all_clean_page_views
SELECT * FROM all_clean_page_views
