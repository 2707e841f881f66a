WITH texts AS (
    SELECT 'review_lines' AS dataset, line_id, delivery_date, line_text AS body FROM review_lines
    UNION ALL SELECT 'movie_lines', line_id, delivery_date, line_text FROM movie_lines
), fields AS (
    SELECT dataset, line_id, delivery_date, unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS kind, generate_subscripts(json_keys(record), 1) AS nth
    FROM {{json_records}}
)
SELECT dataset, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(kind) ELSE 'number' END AS json_type,
       count(*) AS line_count, min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM (SELECT * FROM fields QUALIFY nth = max(nth) OVER (PARTITION BY dataset, line_id, field_name))
GROUP BY ALL
