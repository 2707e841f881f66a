SELECT movie_id, score AS listed_rating FROM {{typed_movies}}
