SELECT movie_id, avg(score) AS avg_rating, count(movie_id) AS comment_count, max(delivery_date) AS last_delivery
FROM {{all_kept_reviews}} GROUP BY movie_id
