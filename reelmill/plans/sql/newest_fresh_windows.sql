SELECT window_json, review_type, count(*) AS review_count
FROM {{windowed_messages}} WHERE review_type = 'Fresh' GROUP BY 1, 2 ORDER BY window_json DESC LIMIT 10
