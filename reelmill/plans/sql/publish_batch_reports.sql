SELECT 'spoiler_share' AS report_name, count(*) AS row_count, sum(spoiler_share) AS value_sum FROM {{spoiler_share}}
UNION ALL SELECT 'rating_by_spoiler', count(*), sum(avg_rating) FROM {{rating_by_spoiler}}
UNION ALL SELECT 'user_activity', count(*), sum(user_count::DOUBLE) FROM {{user_activity}}
UNION ALL SELECT 'rating_extremes', count(*), sum(worst_rating) FROM {{rating_extremes}}
UNION ALL SELECT 'reviews_per_movie', count(*), sum(avg_rating) FROM {{reviews_per_movie}}
UNION ALL SELECT 'rating_by_year', count(*), sum(avg_rating) FROM {{rating_by_year}}
UNION ALL SELECT 'rating_by_duration', count(*), sum(avg_rating) FROM {{rating_by_duration}}
UNION ALL SELECT 'rating_by_genre', count(*), sum(avg_rating) FROM {{rating_by_genre}}
UNION ALL SELECT 'review_vs_listed_rating', count(*), sum(avg_review_rating) FROM {{review_vs_listed_rating}}
