SELECT DISTINCT movie_id, review_month,
       count(*) OVER (PARTITION BY movie_id, review_month) AS review_count,
       first(month_rating) OVER (PARTITION BY movie_id, review_month) AS month_rating,
       first(trailing_rating) OVER (PARTITION BY movie_id, review_month) AS trailing_rating,
       first(to_date_rating) OVER (PARTITION BY movie_id, review_month) AS to_date_rating
FROM (SELECT movie_id, review_month,
             avg(score) OVER (PARTITION BY movie_id, review_month) AS month_rating,
             avg(score) OVER (PARTITION BY movie_id ORDER BY review_month RANGE INTERVAL 11 MONTH PRECEDING) AS trailing_rating,
             avg(score) OVER (PARTITION BY movie_id ORDER BY review_month) AS to_date_rating
      FROM (SELECT *, date_trunc('month', review_day)::DATE AS review_month FROM {{kept_reviews}})
      WHERE movie_id IS NOT NULL AND review_day IS NOT NULL)
