SELECT * FROM {{listed_ratings}} ORDER BY listed_rating DESC NULLS LAST
