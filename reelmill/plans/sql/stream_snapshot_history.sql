WITH messages AS {{unpacked_messages}}
SELECT snapshot_end, publisher_name, count(*) AS review_count
FROM (SELECT DISTINCT date_trunc('hour', msg_time) + INTERVAL 1 HOUR AS snapshot_end FROM messages)
JOIN messages ON msg_time < snapshot_end
WHERE top_critic = 'True' GROUP BY ALL
