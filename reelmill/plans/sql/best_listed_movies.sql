SELECT row_number() OVER (ORDER BY listed_rating DESC NULLS LAST, movie_id NULLS LAST)::INTEGER AS place, *
FROM {{listed_ratings}} QUALIFY place <= 10
