WITH yearly AS (
    SELECT year(review_day)::INTEGER AS review_year, genre, count(*) AS review_count, avg(score) AS avg_rating
    FROM {{kept_reviews}} JOIN {{movie_genres}} USING (movie_id) WHERE review_day IS NOT NULL GROUP BY ALL
)
SELECT y.review_year, y.genre, y.review_count,
       y.review_count / sum(y.review_count) OVER (PARTITION BY y.review_year) AS year_share,
       rank() OVER (PARTITION BY y.review_year ORDER BY y.review_count DESC)::INTEGER AS place,
       coalesce(previous.review_count, 0) AS previous_count, y.avg_rating
FROM yearly y LEFT JOIN yearly previous ON previous.genre = y.genre AND previous.review_year = y.review_year - 1
