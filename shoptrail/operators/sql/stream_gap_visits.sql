-- uses: sessionize_by_gap
SELECT * FROM sessionize_by_gap
