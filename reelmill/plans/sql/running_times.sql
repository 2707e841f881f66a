SELECT movie_id, duration, strict_minutes AS minutes FROM {{typed_movies}}
