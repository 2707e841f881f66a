SELECT rotten_tomatoes_link, count(*) AS review_count, max(msg_time) AS last_time, movie_title
FROM {{unpacked_messages}}
JOIN (SELECT rotten_tomatoes_link, min(movie_title) AS movie_title FROM movie_catalog GROUP BY 1) USING (rotten_tomatoes_link)
GROUP BY ALL
