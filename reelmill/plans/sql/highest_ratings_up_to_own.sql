SELECT movie_id, best_rating, best_text FROM {{rating_extremes}}
