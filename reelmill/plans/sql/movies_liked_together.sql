WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) / count(DISTINCT user_id) OVER () AS share,
           count(DISTINCT user_id) OVER () AS users
    FROM (SELECT DISTINCT movie_id, user_id FROM {{kept_reviews}}
          WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND score >= 8)
), pairs AS (
    SELECT a.user_id, a.movie_id AS movie_a, b.movie_id AS movie_b, a.users * a.share * b.share AS expected
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    QUALIFY count(*) OVER (PARTITION BY movie_a, movie_b) >= 5
)
SELECT movie_a, movie_b, movie_c, count(*) AS user_count, count(*) / any_value(expected) AS lift
FROM (SELECT movie_a, movie_b, NULL AS movie_c, expected FROM pairs
      UNION ALL
      SELECT movie_a, movie_b, c.movie_id, expected * c.share
      FROM pairs JOIN likes c ON c.user_id = pairs.user_id AND c.movie_id > movie_b)
GROUP BY ALL HAVING count(*) >= 5
