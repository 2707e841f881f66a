SELECT window_json, review_type, count(*) AS review_count, coalesce(review_type = 'Fresh', false) AS published
FROM {{windowed_messages}} GROUP BY 1, 2 ORDER BY review_type DESC NULLS LAST, window_json DESC LIMIT 10
