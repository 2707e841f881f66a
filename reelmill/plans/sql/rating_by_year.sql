SELECT release_year AS "year", avg(score) AS avg_rating FROM {{typed_movies}} GROUP BY 1 ORDER BY 1 NULLS FIRST
