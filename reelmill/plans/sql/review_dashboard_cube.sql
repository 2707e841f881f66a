WITH facts AS (SELECT movie_id, year(review_day)::INTEGER AS review_year, spoiler AS is_spoiler, score FROM {{kept_reviews}})
SELECT grouping(review_year, is_spoiler)::INTEGER AS rolled_up, genre, review_year, is_spoiler,
       count(*) AS review_count, avg(score) AS avg_rating
FROM facts LEFT JOIN {{movie_genres}} USING (movie_id) GROUP BY genre, CUBE (review_year, is_spoiler)
UNION ALL
SELECT (4 + grouping(review_year, is_spoiler))::INTEGER, NULL, review_year, is_spoiler, count(*), avg(score)
FROM facts GROUP BY CUBE (review_year, is_spoiler) HAVING count(*) > 0
