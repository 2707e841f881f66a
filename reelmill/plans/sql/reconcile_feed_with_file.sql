WITH sides AS (
    SELECT 'file' AS side, coalesce(COLUMNS(*), '') FROM critic_reviews
    UNION ALL SELECT 'feed', * FROM {{intact_messages}}
), copies AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'file') AS f, count(*) FILTER (side = 'feed') AS m
    FROM sides GROUP BY ALL
)
SELECT rotten_tomatoes_link, sum(f)::BIGINT AS file_count, sum(m)::BIGINT AS feed_count,
       sum(greatest(f - m, 0))::BIGINT AS missing_count, sum(greatest(m - f, 0))::BIGINT AS surplus_count
FROM copies GROUP BY 1
