SELECT movie_id, rotten_tomatoes_link, verdict_count, fresh_share, rating_count, liked_share,
       liked_share - fresh_share AS gap
FROM {{match_movies_to_catalog}}
JOIN (SELECT rotten_tomatoes_link, count(*) AS verdict_count, avg(fresh) AS fresh_share FROM {{verdicts}} GROUP BY 1)
USING (rotten_tomatoes_link)
JOIN (SELECT movie_id, count(*) AS rating_count, avg((score >= 7)::INTEGER) AS liked_share
      FROM {{kept_reviews}} WHERE score IS NOT NULL GROUP BY 1)
USING (movie_id)
WHERE one_to_one
