WITH kept AS {{kept_reviews}},
busy AS (
    SELECT movie_id, review_day, count(*) AS day_count, avg(score) AS day_rating
    FROM kept WHERE movie_id IS NOT NULL AND review_day IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
)
SELECT busy.movie_id, busy.review_day, day_count, count(kept.movie_id) AS prior_count, day_rating,
       avg(kept.score) AS prior_rating
FROM busy LEFT JOIN kept ON kept.movie_id = busy.movie_id AND busy.review_day - kept.review_day BETWEEN 1 AND 28
GROUP BY busy.movie_id, busy.review_day, day_count, day_rating
HAVING 28 * day_count >= 5 * prior_count
