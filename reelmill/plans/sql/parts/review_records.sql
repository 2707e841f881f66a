WITH texts AS (SELECT *, line_text AS body FROM review_lines WHERE trim(line_text, E' \t\r\n') <> '')
SELECT line_id, delivery_date,
       record ->> 'movie_id' AS movie_id,
       record ->> 'user_id' AS user_id,
       record ->> 'rating' AS rating,
       CASE WHEN json_type(record, 'is_spoiler') = 'BOOLEAN' THEN (record ->> 'is_spoiler') = 'true' END AS is_spoiler,
       record ->> 'review_date' AS review_date,
       record ->> 'review_summary' AS review_summary,
       record ->> 'review_text' AS review_text,
       record IS NULL AS broken
FROM {{json_records}}
