SELECT window_start, window_end, review_type, count(*) AS review_count, count(whole_score) AS scored_count,
       avg(whole_score) AS avg_score
FROM {{windowed_messages}} GROUP BY ALL
