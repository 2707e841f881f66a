SELECT avg(score) AS avg_rating FROM {{kept_reviews}}
