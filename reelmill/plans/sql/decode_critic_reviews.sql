SELECT msg_partition, msg_offset, msg_time, rotten_tomatoes_link, critic_name, top_critic, publisher_name, review_type,
       whole_score AS review_score, review_date, review_content
FROM {{unpacked_messages}}
