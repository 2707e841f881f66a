WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT movie_id, user_id FROM {{kept_reviews}} WHERE movie_id IS NOT NULL AND user_id IS NOT NULL)
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_users, count(*) / sqrt(a.size * b.size) AS similarity
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING count(*) >= 3
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INTEGER AS place,
       similar_movie_id, shared_users, similarity
FROM pairs QUALIFY place <= 10
