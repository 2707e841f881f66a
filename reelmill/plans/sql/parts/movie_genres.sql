SELECT DISTINCT * FROM (SELECT movie_id, unnest(genre) AS genre FROM movies) WHERE movie_id IS NOT NULL AND genre IS NOT NULL
