WITH listed AS (
    SELECT *, list_sort(list_distinct(list_transform(genre, lambda g: nullif(lower(trim(g, ' ')), '')))) AS genre_set
    FROM {{typed_movies}} WHERE movie_id IS NOT NULL
), titles AS (
    SELECT *, list_sort(list_distinct(list_transform(string_split(genres, ','),
                                                     lambda g: nullif(lower(trim(g, ' ')), '')))) AS genre_set
    FROM {{typed_catalog}} WHERE rotten_tomatoes_link IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY movie_id) = 1 AND count(*) OVER (PARTITION BY rotten_tomatoes_link) = 1 AS one_to_one
FROM (SELECT DISTINCT movie_id, rotten_tomatoes_link FROM listed JOIN titles USING (release_day, genre_set)
      WHERE len(genre_set) > 0 AND abs(lenient_minutes - minutes) <= 2)
