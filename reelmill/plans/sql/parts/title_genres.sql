SELECT DISTINCT rotten_tomatoes_link, trim(entry, ' ') AS genre
FROM (SELECT rotten_tomatoes_link, unnest(string_split(genres, ',')) AS entry FROM movie_catalog)
WHERE trim(entry, ' ') <> ''
