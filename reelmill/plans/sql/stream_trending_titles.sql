SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY review_count DESC, rotten_tomatoes_link)::INTEGER AS place,
       rotten_tomatoes_link, movie_title, review_count
FROM (SELECT time_bucket(INTERVAL 10 MINUTE, msg_time) AS window_start, rotten_tomatoes_link, count(*) AS review_count
      FROM {{unpacked_messages}} GROUP BY ALL)
JOIN (SELECT rotten_tomatoes_link, min(movie_title) AS movie_title FROM movie_catalog GROUP BY 1) USING (rotten_tomatoes_link)
QUALIFY place <= 5
