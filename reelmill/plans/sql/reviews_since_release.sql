SELECT floor((review_day - release_day) / 7)::INTEGER AS week_no, count(*) AS review_count,
       count(DISTINCT movie_id) AS movie_count, avg(spoiler) AS spoiler_share, avg(score) AS avg_rating
FROM {{kept_reviews}}
JOIN (SELECT movie_id, min(release_day) AS release_day FROM {{typed_movies}} GROUP BY movie_id) USING (movie_id)
WHERE review_day IS NOT NULL AND release_day IS NOT NULL
GROUP BY 1
