SELECT review_type, count(*) AS review_count FROM {{unpacked_messages}} GROUP BY 1
