SELECT spoiler AS is_spoiler, avg(score) AS avg_rating FROM {{kept_reviews}} GROUP BY spoiler
