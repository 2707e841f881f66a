SELECT movie_id, listed_rating, count(spoiler) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       avg(score) AS avg_rating, median(score) AS median_rating, stddev_samp(score) AS rating_stddev,
       avg(spoiler) AS spoiler_share
FROM (SELECT movie_id, avg(score) AS listed_rating FROM {{typed_movies}} WHERE movie_id IS NOT NULL GROUP BY movie_id)
LEFT JOIN {{kept_reviews}} USING (movie_id)
GROUP BY movie_id, listed_rating
