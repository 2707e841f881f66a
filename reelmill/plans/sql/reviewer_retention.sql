WITH activity AS (
    SELECT user_id, year(review_day) AS active_year, min(year(review_day)) OVER (PARTITION BY user_id) AS cohort
    FROM {{kept_reviews}} WHERE user_id IS NOT NULL AND review_day IS NOT NULL
), cohorts AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY cohort)
SELECT cohort::INTEGER AS cohort_year, (active_year - cohort)::INTEGER AS years_later,
       count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM activity JOIN cohorts USING (cohort) GROUP BY 1, 2, cohort_users
