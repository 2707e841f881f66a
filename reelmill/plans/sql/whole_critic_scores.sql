SELECT rotten_tomatoes_link, critic_name, review_score,
       TRY_CAST(regexp_extract(review_score, '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1) AS BIGINT) AS whole_score
FROM critic_reviews
