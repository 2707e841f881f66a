WITH verdicts AS (
    SELECT * FROM {{unpacked_messages}}
    WHERE rotten_tomatoes_link <> '' AND critic_name <> '' AND review_type IN ('Fresh', 'Rotten')
)
SELECT rotten_tomatoes_link, critic_name, a.msg_time AS first_time, b.msg_time AS second_time, b.review_type AS new_type
FROM verdicts a JOIN verdicts b USING (rotten_tomatoes_link, critic_name)
WHERE a.review_type <> b.review_type AND b.msg_time > a.msg_time AND b.msg_time <= a.msg_time + INTERVAL 30 MINUTE
