SELECT movie_id, (ceil(strict_minutes / 15) * 15)::BIGINT AS duration_group, score AS rating
FROM {{typed_movies}} WHERE movie_id IS NOT NULL AND strict_minutes IS NOT NULL AND score IS NOT NULL
