SELECT movie_id, user_id, rating, spoiler AS is_spoiler, review_date, review_summary, review_text FROM {{kept_reviews}}
