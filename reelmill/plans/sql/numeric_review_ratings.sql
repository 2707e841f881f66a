SELECT movie_id, user_id, rating, score AS rating_value FROM {{typed_reviews}}
