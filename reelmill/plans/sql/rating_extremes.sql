SELECT movie_id,
       min(score) OVER by_number AS worst_rating, max(score) OVER by_number AS best_rating,
       min(rating) OVER by_text AS worst_text, max(rating) OVER by_text AS best_text
FROM {{kept_reviews}}
WINDOW by_number AS (PARTITION BY movie_id ORDER BY score NULLS FIRST),
       by_text AS (PARTITION BY movie_id ORDER BY rating NULLS FIRST)
ORDER BY best_rating DESC NULLS LAST
