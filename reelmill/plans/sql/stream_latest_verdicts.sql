SELECT rotten_tomatoes_link, critic_name, review_type, msg_time,
       count(*) OVER (PARTITION BY rotten_tomatoes_link, critic_name) AS message_count
FROM {{unpacked_messages}}
WHERE rotten_tomatoes_link <> '' AND critic_name <> '' AND review_type IN ('Fresh', 'Rotten')
QUALIFY row_number() OVER (PARTITION BY rotten_tomatoes_link, critic_name
                           ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
