SELECT *,
       CASE WHEN regexp_full_match(runtime, number_form) THEN TRY_CAST(runtime AS DOUBLE) END AS minutes,
       CASE WHEN regexp_full_match(audience_rating, number_form) THEN TRY_CAST(audience_rating AS DOUBLE) END AS audience,
       CASE WHEN regexp_full_match(original_release_date, '[ \t\r\n]*\d{4}-\d{1,2}-\d{1,2}[ \t\r\n]*')
            THEN TRY_CAST(original_release_date AS DATE) END AS release_day
FROM (SELECT *, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*' AS number_form FROM movie_catalog)
