SELECT movie_id, duration, hours_text, minutes_text FROM {{typed_movies}}
