SELECT publisher_name, count(*) AS review_count
FROM {{unpacked_messages}} WHERE top_critic = 'True' GROUP BY 1 ORDER BY 2 DESC
