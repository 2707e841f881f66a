SELECT 'reviews' AS dataset, unnest(['sparse', 'bad_rating', 'repeated_row']) AS rule_name, count(*) AS checked_rows,
       unnest([count(*) FILTER (nulls > 2), count(rating) - count(score),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))]) AS failed_rows
FROM {{typed_reviews}}
UNION ALL
SELECT 'movies', unnest(['bad_rating', 'null_key', 'repeated_key']), count(*),
       unnest([count(rating) - count(score), count(*) - count(movie_id), count(movie_id) - count(DISTINCT movie_id)])
FROM {{typed_movies}}
UNION ALL
SELECT 'movie_catalog', unnest(['null_key', 'repeated_key']), count(*),
       unnest([count(*) - count(rotten_tomatoes_link), count(rotten_tomatoes_link) - count(DISTINCT rotten_tomatoes_link)])
FROM movie_catalog
UNION ALL
SELECT 'critic_reviews', unnest(['repeated_row', 'bad_verdict', 'bad_flag']), count(*),
       unnest([count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM critic_reviews)),
               count(*) - count(*) FILTER (review_type IN ('Fresh', 'Rotten')),
               count(*) - count(*) FILTER (top_critic IN ('True', 'False'))])
FROM critic_reviews
