SELECT row_number() OVER (ORDER BY comment_count DESC, movie_id)::INTEGER AS place, *
FROM {{reviews_per_movie}} QUALIFY place <= 20
