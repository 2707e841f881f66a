WITH columns AS (
    SELECT 'spoiler_share' AS report_name, count(*) AS row_count,
           [('avg(is_spoiler)', count(spoiler_share), sum(spoiler_share))] AS figures FROM {{spoiler_share}}
    UNION ALL SELECT 'rating_by_spoiler', count(*),
           [('is_spoiler', count(is_spoiler), sum(is_spoiler)), ('avg_rating', count(avg_rating), sum(avg_rating))]
    FROM {{rating_by_spoiler}}
    UNION ALL SELECT 'user_activity', count(*),
           [('user_id', count(user_id), NULL), ('user_count', count(user_count), sum(user_count))]
    FROM {{user_activity}}
    UNION ALL SELECT 'rating_extremes', count(*),
           [('movie_id', count(movie_id), NULL), ('worst_rating', count(worst_rating), sum(worst_rating)),
            ('best_rating', count(best_rating), sum(best_rating)), ('worst_text', count(worst_text), NULL),
            ('best_text', count(best_text), NULL)]
    FROM {{rating_extremes}}
    UNION ALL SELECT 'reviews_per_movie', count(*),
           [('movie_id', count(movie_id), NULL), ('avg_rating', count(avg_rating), sum(avg_rating)),
            ('comment_count', count(comment_count), sum(comment_count))]
    FROM {{reviews_per_movie}}
    UNION ALL SELECT 'rating_by_year', count(*),
           [('year', count(year), sum(year)), ('avg(rating)', count(avg_rating), sum(avg_rating))]
    FROM {{rating_by_year}}
    UNION ALL SELECT 'rating_by_duration', count(*),
           [('duration_group', count(duration_group), sum(duration_group)), ('avg(rating)', count(avg_rating), sum(avg_rating))]
    FROM {{rating_by_duration}}
    UNION ALL SELECT 'rating_by_genre', count(*),
           [('genre', count(genre), NULL), ('avg(rating)', count(avg_rating), sum(avg_rating))]
    FROM {{rating_by_genre}}
    UNION ALL SELECT 'review_vs_listed_rating', count(*),
           [('movie_id', count(movie_id), NULL), ('avg(professional_rating)', count(avg_review_rating), sum(avg_review_rating)),
            ('client_rating', count(listed_rating), sum(listed_rating))]
    FROM {{review_vs_listed_rating}}
    UNION ALL SELECT 'top_critic_reviews_by_publisher', count(*),
           [('publisher_name', count(publisher_name), NULL), ('NumOfTopCriticsPublisher', count(*), sum(review_count))]
    FROM {{top_critic_reviews_by_publisher}}
    UNION ALL SELECT 'critic_reviews_per_title', count(*),
           [('NumberOfCritics', count(*), sum(review_count)), ('rotten_tomatoes_link', count(rotten_tomatoes_link), NULL),
            ('movie_title', count(movie_title), NULL)]
    FROM {{critic_reviews_per_title}}
    UNION ALL SELECT 'newest_fresh_windows', count(*),
           [('window', count(window_json), NULL), ('review_type', count(review_type), NULL), ('count', count(*), sum(review_count))]
    FROM {{newest_fresh_windows}}
)
SELECT report_name, figure[1] AS column_name, row_count, figure[2] AS filled_count, figure[3]::DOUBLE AS value_sum
FROM (SELECT *, unnest(figures) AS figure FROM columns)
