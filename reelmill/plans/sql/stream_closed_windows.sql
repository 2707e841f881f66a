SELECT window_start, window_end, count(*) AS review_count, count(*) FILTER (review_type = 'Fresh') AS fresh_count,
       count(*) FILTER (review_type = 'Rotten') AS rotten_count
FROM {{windowed_messages}}
WHERE epoch_us(window_end + INTERVAL 10 MINUTE) <= (SELECT max(epoch_us(msg_time)) FROM critic_messages)
GROUP BY ALL
