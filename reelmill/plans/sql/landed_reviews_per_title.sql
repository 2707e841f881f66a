SELECT rotten_tomatoes_link, movie_title, review_count FROM movie_catalog JOIN {{landed_reviews_per_link}} USING (rotten_tomatoes_link)
