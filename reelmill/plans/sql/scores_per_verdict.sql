SELECT review_type, count(review_score) AS scored_count, avg(score) AS avg_score FROM {{scored_critic_reviews}} GROUP BY 1
