SELECT (ceil(strict_minutes / 15) * 15)::BIGINT AS duration_group, avg(score) AS avg_rating
FROM {{typed_movies}} WHERE strict_minutes IS NOT NULL AND score IS NOT NULL GROUP BY 1 ORDER BY 1 DESC
