SELECT rotten_tomatoes_link, movie_title, review_count, content_chars
FROM movie_catalog
JOIN (SELECT coalesce(rotten_tomatoes_link, '') AS rotten_tomatoes_link, count(*) AS review_count,
             coalesce(sum(length(review_content)), 0)::BIGINT AS content_chars
      FROM {{critic_records}} WHERE field_count >= 8 GROUP BY 1) USING (rotten_tomatoes_link)
