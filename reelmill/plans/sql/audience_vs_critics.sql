SELECT rotten_tomatoes_link, movie_title, count(*) AS verdict_count, avg(fresh) AS fresh_share,
       avg(fresh) FILTER (top_critic = 'True') AS top_fresh_share, audience_share
FROM {{verdicts}}
JOIN (SELECT rotten_tomatoes_link, min(movie_title) AS movie_title, avg(audience) / 100 AS audience_share
      FROM {{typed_catalog}} GROUP BY 1) USING (rotten_tomatoes_link)
GROUP BY ALL
