-- uses: time_to_purchase
SELECT * FROM time_to_purchase
