SELECT year(review_day)::INTEGER AS review_year, count(*) AS row_count, count(line_id) AS delivered_count,
       sum(spoiler)::BIGINT AS spoiler_count
FROM {{all_kept_reviews}} GROUP BY 1
