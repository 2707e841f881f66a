WITH kept AS {{all_kept_reviews}},
winners AS (
    SELECT * FROM kept WHERE line_id IS NOT NULL AND movie_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, user_id ORDER BY delivery_date DESC, line_id DESC) = 1
)
SELECT movie_id, user_id, rating, spoiler AS is_spoiler, review_date, line_id
FROM (SELECT * FROM kept ANTI JOIN winners USING (movie_id, user_id) WHERE line_id IS NULL UNION ALL SELECT * FROM winners)
