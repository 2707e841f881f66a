SELECT window_start, count(*) AS review_count FROM {{windowed_messages}} GROUP BY 1
