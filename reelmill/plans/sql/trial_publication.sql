SELECT coalesce(publisher_name, '') AS publisher_name, count(*) AS review_count FROM critic_reviews GROUP BY 1
