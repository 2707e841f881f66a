SELECT (ceil(lenient_minutes / 15) * 15)::BIGINT AS duration_group, count(*) AS rated_count, avg(score) AS avg_rating
FROM {{typed_movies}} WHERE lenient_minutes IS NOT NULL AND score IS NOT NULL GROUP BY 1 ORDER BY 1 DESC
