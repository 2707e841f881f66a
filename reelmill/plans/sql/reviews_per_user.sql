SELECT user_id, count(*) AS review_count, count(DISTINCT movie_id) AS movie_count, avg(score) AS avg_rating,
       avg(spoiler) AS spoiler_share, min(review_day) AS first_date, max(review_day) AS last_date
FROM {{kept_reviews}} WHERE user_id IS NOT NULL GROUP BY user_id
