SELECT * FROM {{typed_reviews}} WHERE nulls <= 2
