-- Every review with its number of null columns, its rating as a number and its date as a date.
SELECT *,
       7 - list_count([movie_id, user_id, rating, is_spoiler::VARCHAR, review_date, review_summary, review_text]) AS nulls,
       coalesce(is_spoiler, false)::INTEGER AS spoiler,
       CASE WHEN regexp_full_match(rating, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
             AND isfinite(TRY_CAST(rating AS DOUBLE))
            THEN TRY_CAST(rating AS DOUBLE) END AS score,
       CASE WHEN regexp_full_match(review_date, '[ \t\r\n]*\d{1,2} [A-Za-z]+ \d{4}[ \t\r\n]*')
            THEN try_strptime(trim(review_date, E' \t\r\n'), '%d %B %Y')::DATE END AS review_day
FROM reviews
