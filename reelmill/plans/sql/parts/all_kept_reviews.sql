-- The kept rows of the history and of the deliveries; only the latter have a line_id.
SELECT * FROM {{kept_reviews}}
UNION ALL BY NAME
(WITH reviews AS {{review_records}} SELECT * FROM {{kept_reviews}})
