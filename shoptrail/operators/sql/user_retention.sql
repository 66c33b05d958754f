-- uses: clean_page_views, clean_purchases
WITH days AS (SELECT user_id, browse_timestamp::DATE AS day FROM clean_page_views UNION SELECT user_id, transaction_timestamp::DATE FROM clean_purchases),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY cohort_day),
active AS (SELECT cohort_day, day - cohort_day AS days_later, count(*) AS active_users FROM days JOIN cohorts USING (user_id) GROUP BY 1, 2)
SELECT cohort_day, days_later, cohort_users, active_users, active_users / cohort_users AS rate FROM active JOIN sizes USING (cohort_day)
