SELECT * FROM {{rating_by_genre}} ORDER BY genre NULLS FIRST LIMIT 20
