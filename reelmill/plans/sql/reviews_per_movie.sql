SELECT movie_id, avg(score) AS avg_rating, count(movie_id) AS comment_count
FROM {{kept_reviews}} GROUP BY movie_id ORDER BY comment_count DESC
