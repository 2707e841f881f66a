SELECT critic_name, count(*) AS review_count
FROM {{unpacked_messages}} WHERE top_critic = 'True' AND whole_score IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
