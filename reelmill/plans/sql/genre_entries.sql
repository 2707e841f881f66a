SELECT movie_id, unnest(genre) AS genre, score AS rating FROM {{typed_movies}}
