WITH delivered AS (
    WITH texts AS (SELECT *, line_text AS body FROM movie_lines),
    movies AS (
        SELECT record ->> 'movie_id' AS movie_id, record ->> 'rating' AS rating, '' AS duration, '' AS release_date,
               delivery_date, line_id
        FROM {{json_records}}
    )
    SELECT movie_id, delivery_date AS valid_from, score AS listed_rating FROM {{typed_movies}}
    QUALIFY row_number() OVER (PARTITION BY movie_id, delivery_date ORDER BY line_id DESC) = 1
),
changes AS (
    SELECT * FROM (SELECT * FROM delivered UNION ALL SELECT movie_id, NULL, max(score) FROM {{typed_movies}} GROUP BY movie_id)
    WHERE movie_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1 OR listed_rating IS DISTINCT FROM lag(listed_rating) OVER timeline
),
periods AS (
    SELECT movie_id, valid_from, lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST) AS valid_to,
           listed_rating
    FROM changes
),
arrivals AS (SELECT * FROM {{all_kept_reviews}} WHERE line_id IS NOT NULL)
SELECT periods.*, count(line_id) AS review_count, avg(score) AS avg_review_rating
FROM periods LEFT JOIN arrivals ON arrivals.movie_id = periods.movie_id
     AND delivery_date >= coalesce(valid_from, '-infinity') AND delivery_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
