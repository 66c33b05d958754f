-- uses: page_popularity
SELECT * FROM page_popularity
