SELECT user_id, movie_id, count(user_id) OVER (PARTITION BY user_id) AS user_count FROM reviews
