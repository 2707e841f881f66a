SELECT movie_id, genre, duration, score AS rating, release_date, plot_summary FROM {{typed_movies}}
