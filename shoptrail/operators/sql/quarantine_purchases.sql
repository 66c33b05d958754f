-- uses: checked_purchases
SELECT "user", session_id, "timestamp", "transaction", reason FROM checked_purchases WHERE reason IS NOT NULL
