SELECT date_trunc('hour', msg_time) AS hour_start, genre, count(*) AS verdict_count,
       avg((review_type = 'Fresh')::INTEGER) AS fresh_share
FROM {{unpacked_messages}} JOIN {{title_genres}} USING (rotten_tomatoes_link)
WHERE review_type IN ('Fresh', 'Rotten') GROUP BY ALL
