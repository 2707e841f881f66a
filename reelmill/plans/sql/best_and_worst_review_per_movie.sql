WITH rated AS (SELECT * FROM {{kept_reviews}} WHERE movie_id IS NOT NULL AND score IS NOT NULL)
SELECT *
FROM (SELECT movie_id, score AS worst_rating, user_id AS worst_user_id, review_summary AS worst_summary FROM rated
      QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY score, user_id, review_summary) = 1)
JOIN (SELECT movie_id, score AS best_rating, user_id AS best_user_id, review_summary AS best_summary FROM rated
      QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id, review_summary) = 1)
USING (movie_id)
