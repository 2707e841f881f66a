SELECT user_id, count(user_id) OVER (PARTITION BY user_id) AS user_count FROM {{kept_reviews}} ORDER BY user_count DESC
