SELECT movie_id, strict_minutes AS minutes, (ceil(strict_minutes / 15) * 15)::BIGINT AS duration_group FROM {{typed_movies}}
