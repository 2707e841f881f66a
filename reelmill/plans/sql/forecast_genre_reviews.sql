WITH monthly AS (
    SELECT genre, date_trunc('month', review_day)::DATE AS review_month, count(*) AS n
    FROM {{kept_reviews}} JOIN {{movie_genres}} USING (movie_id) WHERE review_day IS NOT NULL GROUP BY ALL
), numbered AS (SELECT genre, datediff('month', max(review_month) OVER (), review_month) AS x, n FROM monthly),
lines AS (
    SELECT genre, regr_intercept(coalesce(n, 0), x) AS intercept, regr_slope(coalesce(n, 0), x) AS slope
    FROM (SELECT genre, unnest(range(-35, 1)) AS x FROM (SELECT DISTINCT genre FROM numbered WHERE x > -36))
    LEFT JOIN numbered USING (genre, x) GROUP BY genre
)
SELECT genre, ((SELECT max(review_month) FROM monthly) + to_months(ahead::INTEGER))::DATE AS forecast_month,
       greatest(intercept + slope * ahead, 0) AS forecast_count
FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM lines)
