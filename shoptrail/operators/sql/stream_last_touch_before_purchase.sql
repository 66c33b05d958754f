-- uses: last_touch_before_purchase
SELECT * FROM last_touch_before_purchase
