SELECT movie_id, worst_rating, worst_text FROM {{rating_extremes}}
