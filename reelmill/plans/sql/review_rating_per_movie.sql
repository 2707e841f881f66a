SELECT movie_id, avg(score) AS avg_rating FROM {{kept_reviews}} GROUP BY movie_id
