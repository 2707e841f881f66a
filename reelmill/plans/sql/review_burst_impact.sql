WITH kept AS (SELECT * FROM {{kept_reviews}} WHERE review_day IS NOT NULL),
bursts AS (SELECT movie_id, review_day FROM {{review_bursts}}),
genres AS {{movie_genres}},
compared AS (
    SELECT movie_id, movie_id AS other FROM bursts
    UNION
    SELECT own.movie_id, other.movie_id FROM genres own JOIN genres other USING (genre)
    WHERE own.movie_id IN (SELECT movie_id FROM bursts) AND other.movie_id NOT IN (SELECT movie_id FROM bursts)
),
near AS (
    SELECT bursts.*, score, other = bursts.movie_id AS own,
           bursts.review_day - kept.review_day BETWEEN 1 AND 365 AS earlier,
           kept.review_day - bursts.review_day BETWEEN 1 AND 365 AS later
    FROM bursts JOIN compared USING (movie_id) JOIN kept ON kept.movie_id = other
)
SELECT movie_id, review_day,
       count(*) FILTER (own AND earlier) AS before_count,
       count(*) FILTER (own AND later) AS after_count,
       before_count * count(*) FILTER (NOT own AND later) / nullif(count(*) FILTER (NOT own AND earlier), 0) AS expected_count,
       avg(score) FILTER (own AND earlier) AS before_rating,
       avg(score) FILTER (own AND later) AS after_rating,
       before_rating + avg(score) FILTER (NOT own AND later) - avg(score) FILTER (NOT own AND earlier) AS expected_rating
FROM near GROUP BY movie_id, review_day
