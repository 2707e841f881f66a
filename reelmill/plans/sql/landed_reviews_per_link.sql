SELECT rotten_tomatoes_link, count(*) AS review_count FROM critic_reviews GROUP BY 1
