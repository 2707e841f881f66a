WITH texts AS (SELECT *, line_text AS body FROM movie_lines),
winners AS (
    SELECT record ->> 'movie_id' AS movie_id,
           CASE WHEN json_type(record, 'genre') = 'ARRAY' THEN record ->> '$.genre[*]' END AS genre,
           record ->> 'duration' AS duration, record ->> 'rating' AS rating,
           record ->> 'release_date' AS release_date, line_id
    FROM {{json_records}}
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY delivery_date DESC, line_id DESC) = 1
)
SELECT movie_id, genre, duration, score AS rating, release_date, line_id
FROM (SELECT * FROM {{typed_movies}} ANTI JOIN winners USING (movie_id)
      UNION ALL BY NAME
      (WITH movies AS (SELECT * FROM winners) SELECT * FROM {{typed_movies}}))
