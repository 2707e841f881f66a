SELECT publisher_name, count(*) AS review_count, count(DISTINCT critic_name) AS critic_count,
       count(DISTINCT critic_name) FILTER (top_critic = 'True') AS top_critic_count,
       count(DISTINCT rotten_tomatoes_link) AS title_count,
       avg(CASE review_type WHEN 'Fresh' THEN 1 WHEN 'Rotten' THEN 0 END) AS fresh_share
FROM critic_reviews GROUP BY publisher_name
