WITH rated AS (SELECT * FROM {{kept_reviews}} WHERE movie_id IS NOT NULL AND score IS NOT NULL),
damped AS (
    SELECT movie_id, count(*) AS rating_count,
           (sum(score) + 25 * (SELECT avg(score) FROM rated)) / (count(*) + 25) AS damped_rating
    FROM rated GROUP BY movie_id
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(damped_rating, 9) DESC, movie_id)::INTEGER AS place,
       movie_id, rating_count, damped_rating
FROM damped JOIN {{movie_genres}} USING (movie_id)
QUALIFY place <= 10
