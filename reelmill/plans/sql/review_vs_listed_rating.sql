SELECT movie_id, avg_rating AS avg_review_rating, score AS listed_rating
FROM {{typed_movies}} JOIN {{reviews_per_movie}} USING (movie_id)
