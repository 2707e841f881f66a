WITH texts AS (SELECT *, try(decode(payload)) AS body FROM critic_messages)
SELECT msg_partition, msg_offset, payload,
       make_timestamp(epoch_us(msg_time)) AS msg_time,
       record IS NULL AS broken,
       record ->> 'rotten_tomatoes_link' AS rotten_tomatoes_link,
       record ->> 'critic_name' AS critic_name,
       record ->> 'top_critic' AS top_critic,
       record ->> 'publisher_name' AS publisher_name,
       record ->> 'review_type' AS review_type,
       record ->> 'review_score' AS review_score,
       record ->> 'review_date' AS review_date,
       record ->> 'review_content' AS review_content,
       TRY_CAST(regexp_extract(review_score, '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1) AS BIGINT) AS whole_score
FROM {{json_records}}
