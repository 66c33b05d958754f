-- uses: clean_page_views
SELECT * FROM clean_page_views
