SELECT * EXCLUDE (delivery_date) FROM {{review_records}}
