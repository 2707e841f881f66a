WITH marked AS (
    SELECT *, msg_time - lag(msg_time) OVER (PARTITION BY publisher_name ORDER BY msg_time) > INTERVAL 5 MINUTE AS opens
    FROM {{unpacked_messages}} WHERE publisher_name <> ''
)
SELECT publisher_name, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS review_count,
       count(*) FILTER (top_critic = 'True') AS top_critic_reviews
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY publisher_name ORDER BY msg_time) AS nth FROM marked)
GROUP BY publisher_name, nth
