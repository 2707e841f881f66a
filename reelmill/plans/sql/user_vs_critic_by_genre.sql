SELECT genre, count(score) AS rating_count, avg(score) AS avg_user_rating, count(fresh) AS verdict_count,
       avg(fresh) AS fresh_share
FROM (SELECT genre, score FROM {{kept_reviews}} JOIN {{movie_genres}} USING (movie_id) WHERE score IS NOT NULL
      UNION ALL BY NAME
      SELECT genre, fresh FROM {{verdicts}} JOIN {{title_genres}} USING (rotten_tomatoes_link))
GROUP BY genre
