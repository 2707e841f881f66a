WITH records AS (
    SELECT file_id, unnest(regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record FROM critic_files
), split AS (
    SELECT file_id,
           list_transform(regexp_extract_all(',' || record, ',((?:"[^"]*")*[^,]*)', 1),
                          lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS f
    FROM records
)
SELECT file_id, f[1] AS rotten_tomatoes_link, f[2] AS critic_name, f[3] AS top_critic, f[4] AS publisher_name,
       f[5] AS review_type, f[6] AS review_score, f[7] AS review_date, f[8] AS review_content, len(f) AS field_count
FROM split
