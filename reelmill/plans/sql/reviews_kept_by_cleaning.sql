SELECT * EXCLUDE (nulls, spoiler, score, review_day) FROM {{kept_reviews}}
