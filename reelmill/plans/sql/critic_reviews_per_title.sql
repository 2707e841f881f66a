SELECT review_count, rotten_tomatoes_link, movie_title
FROM movie_catalog
JOIN (SELECT rotten_tomatoes_link, count(*) AS review_count FROM {{unpacked_messages}} GROUP BY 1) USING (rotten_tomatoes_link)
