SELECT dataset, key_value, count(*) AS row_count
FROM (SELECT 'reviews' AS dataset, movie_id AS key_value FROM reviews ANTI JOIN movies USING (movie_id)
      UNION ALL SELECT 'movies', movie_id FROM movies ANTI JOIN reviews USING (movie_id)
      UNION ALL SELECT 'critic_reviews', rotten_tomatoes_link
                FROM critic_reviews ANTI JOIN movie_catalog USING (rotten_tomatoes_link)
      UNION ALL SELECT 'movie_catalog', rotten_tomatoes_link
                FROM movie_catalog ANTI JOIN critic_reviews USING (rotten_tomatoes_link))
GROUP BY ALL
