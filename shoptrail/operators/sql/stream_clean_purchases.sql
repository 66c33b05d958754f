-- uses: clean_purchases
SELECT * FROM clean_purchases
