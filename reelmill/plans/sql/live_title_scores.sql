WITH history AS (SELECT DISTINCT coalesce(COLUMNS(*), '') FROM critic_reviews),
together AS (
    SELECT *, true AS landed FROM history
    UNION ALL SELECT *, false FROM (SELECT * FROM {{intact_messages}} EXCEPT SELECT * FROM history)
),
titles AS (SELECT rotten_tomatoes_link, min(movie_title) AS movie_title FROM movie_catalog GROUP BY ALL)
SELECT rotten_tomatoes_link, movie_title,
       count(*) FILTER (landed) AS history_count,
       count(*) FILTER (NOT landed) AS live_count,
       avg((review_type = 'Fresh')::INTEGER) FILTER (landed) AS history_share,
       avg((review_type = 'Fresh')::INTEGER) AS fresh_share
FROM together LEFT JOIN titles USING (rotten_tomatoes_link)
WHERE rotten_tomatoes_link <> '' AND review_type IN ('Fresh', 'Rotten')
GROUP BY ALL
