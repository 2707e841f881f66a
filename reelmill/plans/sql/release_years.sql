SELECT movie_id, release_date, release_year AS "year" FROM {{typed_movies}}
