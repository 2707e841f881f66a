SELECT msg_partition, msg_offset, critic_name, whole_score AS review_score
FROM {{unpacked_messages}} WHERE whole_score IS NOT NULL
