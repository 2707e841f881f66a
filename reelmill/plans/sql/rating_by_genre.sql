SELECT genre, avg(rating) AS avg_rating FROM {{genre_entries}} GROUP BY genre
